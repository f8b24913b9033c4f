SELECT event, cookie AS user_id, CAST(floor(epoch(eventtime)) AS BIGINT) - 3 * 3600 AS event_time,
       price, day
FROM (
    SELECT 'cpc click' AS event, cookie, eventtime, price * 30 / 100 AS price, "filter", state, day
    FROM cpc_clicks
    UNION ALL
    SELECT 'cpa click', cookie, eventtime, offer_price * fee * 0.05, "filter", state, day
    FROM cpa_clicks
    WHERE coalesce(type_id, 0) = 0
)
WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-02'
  AND eventtime IS NOT NULL AND cookie <> '' AND coalesce("filter", 0) = 0 AND state = 1
