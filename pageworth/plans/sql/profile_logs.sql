WITH events AS (
    SELECT 'page_views' AS log, day, user_id, eventtime FROM page_views
    UNION ALL SELECT 'cpc_clicks', day, cookie, eventtime FROM cpc_clicks
    UNION ALL SELECT 'cpa_clicks', day, cookie, eventtime FROM cpa_clicks
), activity AS (
    SELECT log, day, user_id, CAST(floor(epoch(eventtime)) AS BIGINT) - 10800 AS at_time,
           1 AS weight
    FROM events
    UNION ALL SELECT 'visits', day, user_id, utc_start_time, 100 FROM visits
), spans(span, seconds) AS (
    VALUES ('history', NULL), ('stray', NULL), ('era', 300 * 4096), ('slice', 300), ('second', 1)
)
SELECT log, day, user_id, span,
       coalesce(CAST(floor(at_time / seconds) AS BIGINT) * seconds, 0) AS start,
       CAST(sum(weight) AS BIGINT) AS "load", min(at_time) AS first_time, max(at_time) AS last_time
FROM activity, spans
WHERE day IS NOT NULL AND user_id != '' AND at_time IS NOT NULL
  AND (span != 'stray' OR abs(at_time - epoch(day)) > 7 * 86400)
GROUP BY ALL
HAVING sum(weight) >= 1000
