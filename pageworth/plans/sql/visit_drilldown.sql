WITH events_of_day AS (
    SELECT user_id, 'access' AS event, event_time, CAST(0 AS DOUBLE) AS price,
           request, page_type, page_id
    FROM dated_views
    WHERE day = DATE '2016-11-20' AND page_id = '7340215'
    QUALIFY {{starts_run}}
    UNION ALL
    SELECT user_id, event, event_time, price, NULL, NULL, NULL
    FROM dated_clicks
    WHERE day = DATE '2016-11-20'
)
SELECT visit_id, visit_start, visit_duration, e.*
FROM counted_visits v
JOIN events_of_day e ON e.user_id = v.user_id
WHERE v.day = DATE '2016-11-20'
  AND event_time >= visit_start - if(event = 'access', 60, 0) AND event_time < visit_end
QUALIFY bool_or(event = 'access') OVER (PARTITION BY visit_id)
