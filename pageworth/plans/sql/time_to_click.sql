WITH seconds AS (
    SELECT visit_id, event_time, max(page_type) AS page_type FROM held_views GROUP BY ALL
), delays AS (
    SELECT v.page_type, c.event, c.event_time - v.event_time AS delay
    FROM held_clicks c
    ASOF JOIN seconds v ON c.visit_id = v.visit_id AND c.event_time >= v.event_time
)
SELECT page_type, event, count(*) AS click_count, avg(delay) AS mean_s,
       quantile_cont(delay, 0.5) AS median_s, quantile_cont(delay, 0.9) AS p90_s
FROM delays
GROUP BY ALL
