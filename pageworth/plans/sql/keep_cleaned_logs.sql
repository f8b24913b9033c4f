SELECT log, day, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
       sum(price) AS revenue
FROM (
    SELECT 'page_views' AS log, day, event_time AS time, CAST(NULL AS DOUBLE) AS price
    FROM dated_views
    UNION ALL
    SELECT if(event = 'cpc click', 'cpc_clicks', 'cpa_clicks'), day, event_time, price
    FROM dated_clicks
    UNION ALL
    SELECT 'visits', day, visit_start, NULL
    FROM counted_visits
)
GROUP BY ALL
