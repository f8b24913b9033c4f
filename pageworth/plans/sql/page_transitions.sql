WITH steps AS (
    SELECT page_type AS from_type, page_id AS from_id,
           lead(page_type) OVER visit AS to_type, lead(page_id) OVER visit AS to_id,
           lead(downstream_revenue) OVER visit AS next_revenue,
           count(*) OVER (PARTITION BY page_type, page_id) AS views
    FROM downstream_revenue
    WINDOW visit AS (PARTITION BY visit_id ORDER BY event_time, page_type, page_id)
)
SELECT from_type, from_id, to_type, to_id, count(*) AS moves, count(*) / max(views) AS share,
       avg(next_revenue) AS mean_downstream
FROM steps
WHERE to_type IS NOT NULL
GROUP BY ALL
