WITH distinct_rows AS (
    SELECT 'page_views' AS log, *, count(*) AS copies FROM page_views GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'cpc_clicks' AS log, *, count(*) AS copies FROM cpc_clicks GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'cpa_clicks' AS log, *, count(*) AS copies FROM cpa_clicks GROUP BY ALL
)
SELECT log, day, CAST(sum(copies) AS BIGINT) AS row_count,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(if(day > CAST(eventtime AS DATE), copies, 0)) AS BIGINT) AS late_rows,
       CAST(greatest(max(day - CAST(eventtime AS DATE)), 0) AS INTEGER) AS max_days_late
FROM distinct_rows
WHERE day IS NOT NULL
GROUP BY ALL
