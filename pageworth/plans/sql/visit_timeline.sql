SELECT visit_id, visit_start, visit_duration, user_id, 'access' AS event, event_time,
       CAST(0 AS DOUBLE) AS price, request, page_type, page_id
FROM held_views
UNION ALL
SELECT visit_id, visit_start, visit_duration, user_id, event, event_time, price, NULL, NULL, NULL
FROM held_clicks
