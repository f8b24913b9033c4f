SELECT *
FROM page_diagnostics
JOIN (
    SELECT page_type, page_id, min(event_time) AS first_time, max(event_time) AS last_time
    FROM downstream_revenue
    GROUP BY ALL
) USING (page_type, page_id)
