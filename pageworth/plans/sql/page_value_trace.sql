WITH traced AS (SELECT * FROM downstream_revenue WHERE page_id = '7340215')
SELECT visit_id, user_id, 'access' AS event, event_time, CAST(0 AS DOUBLE) AS price,
       page_type, page_id, downstream_revenue
FROM traced
UNION ALL
SELECT visit_id, user_id, event, event_time, price, NULL, NULL, NULL
FROM held_clicks
WHERE visit_id IN (SELECT visit_id FROM traced)
