WITH held AS (
    SELECT 'per_user' AS reload_rule, visit_id, event_time, page_type, page_id FROM held_views
    UNION ALL
    SELECT 'none', * FROM held_views_with_reloads
    UNION ALL
    SELECT 'per_visit', * FROM held_views_with_reloads
    QUALIFY (page_type, page_id) IS DISTINCT FROM lag((page_type, page_id)) OVER (
        PARTITION BY visit_id ORDER BY event_time, page_type, page_id
    )
), valued AS (
    SELECT reload_rule, visit_id, page_type, page_id,
           count(*) AS views, avg({{later_revenue}}) AS visit_value
    FROM held v
    GROUP BY reload_rule, visit_id, page_type, page_id
)
SELECT reload_rule, page_type, page_id, CAST(sum(views) AS BIGINT) AS views, count(*) AS n,
       avg(visit_value) AS mean_value
FROM valued
GROUP BY ALL
