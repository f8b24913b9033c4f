WITH pauses AS (
    SELECT user_id, event_time,
           event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM classified_views
), numbered AS (
    SELECT *, sum(if(pause > 1800, 1, 0)) OVER (PARTITION BY user_id ORDER BY event_time) AS number
    FROM pauses
)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS views
FROM numbered
GROUP BY user_id, number
