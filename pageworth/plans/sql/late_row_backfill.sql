WITH punctual_views AS (
    SELECT * FROM dated_views WHERE event_time + 3 * 3600 >= epoch(day) QUALIFY {{starts_run}}
), punctual_clicks AS (
    SELECT * FROM dated_clicks WHERE event_time + 3 * 3600 >= epoch(day)
), credited AS (
    SELECT visit_id, e.event_time, page_type, page_id, coalesce(sum(c.price), 0) AS revenue
    FROM counted_visits v
    JOIN punctual_views e
      ON e.user_id = v.user_id AND e.event_time >= visit_start - 60 AND e.event_time < visit_end
    LEFT JOIN punctual_clicks c
      ON c.user_id = v.user_id
     AND c.event_time >= greatest(visit_start, e.event_time) AND c.event_time < visit_end
    GROUP BY ALL
), earlier AS (
    SELECT visit_id, page_type, page_id, avg(revenue) AS old_value FROM credited GROUP BY ALL
)
SELECT visit_id, page_type, page_id,
       CASE
           WHEN old_value IS NULL THEN 'insert'
           WHEN visit_value IS NULL THEN 'delete'
           WHEN abs(visit_value - old_value) > 1e-6 THEN 'update'
       END AS change,
       old_value, visit_value AS new_value
FROM earlier
FULL JOIN visit_page_values USING (visit_id, page_type, page_id)
WHERE change IS NOT NULL
