SELECT log, day, count(*) AS row_count, count(DISTINCT nullif(user_id, '')) AS users
FROM (
    SELECT 'page_views' AS log, day, user_id FROM page_views
    UNION ALL SELECT 'cpc_clicks', day, cookie FROM cpc_clicks
    UNION ALL SELECT 'cpa_clicks', day, cookie FROM cpa_clicks
    UNION ALL SELECT 'visits', day, user_id FROM visits
)
WHERE day IS NOT NULL
GROUP BY ALL
