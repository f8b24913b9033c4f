WITH lags AS (
    SELECT e.user_id, event_time, page_type, page_id,
           bool_or(visit_start <= event_time AND event_time < visit_end) AS inside,
           min(visit_start - event_time) FILTER (visit_start > event_time) AS lag_s
    FROM collapse_reloads e
    LEFT JOIN counted_visits v ON v.user_id = e.user_id AND v.visit_end IS NOT NULL
    GROUP BY ALL
)
SELECT page_type,
       CASE
           WHEN inside THEN 'inside'
           WHEN lag_s IS NULL THEN 'none'
           WHEN lag_s <= 10 THEN '1-10'
           WHEN lag_s <= 30 THEN '11-30'
           WHEN lag_s <= 60 THEN '31-60'
           WHEN lag_s <= 120 THEN '61-120'
           WHEN lag_s <= 300 THEN '121-300'
           ELSE 'over 300'
       END AS band,
       count(*) AS views, count(*) / sum(count(*)) OVER (PARTITION BY page_type) AS share
FROM lags
GROUP BY page_type, band
