SELECT landing_type AS page_type, landing_id AS page_id, count(*) AS visits,
       count(*) FILTER (views = 1 AND cpc_count + cpa_count = 0) AS bounces,
       count(*) FILTER (revenue > 0) AS earning_visits, avg(revenue) AS mean_revenue
FROM visit_summary
WHERE views > 0
GROUP BY ALL
