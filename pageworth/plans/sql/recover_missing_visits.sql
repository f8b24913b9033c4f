WITH happenings AS (
    SELECT user_id, event_time, true AS is_view, NULL AS price FROM collapse_reloads
    UNION ALL
    SELECT user_id, event_time, false, price FROM priced_clicks
), unheld AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM happenings e
    WHERE NOT EXISTS (
        SELECT 1 FROM counted_visits v
        WHERE v.user_id = e.user_id
          AND event_time >= visit_start - if(is_view, 60, 0) AND event_time < visit_end
    )
), numbered AS (
    SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS number
    FROM unheld
)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) FILTER (is_view) AS views, count(*) FILTER (NOT is_view) AS click_count,
       coalesce(sum(price), 0) AS revenue
FROM numbered
GROUP BY user_id, number
