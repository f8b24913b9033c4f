SELECT day, count(*) AS visits, count(*) FILTER (views = 0) AS without_views,
       count(*) FILTER (views = 0 AND visit_id IN (SELECT visit_id FROM held_views_with_reloads))
           AS only_reloads,
       count(*) FILTER (views = 0 AND cpc_count + cpa_count > 0) AS with_clicks,
       coalesce(sum(revenue) FILTER (views = 0), 0) AS revenue,
       count(*) FILTER (views = 0) / count(*) AS share
FROM visit_summary
GROUP BY day
