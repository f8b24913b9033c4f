SELECT 'visit_values' AS stage, page_type, count(*) AS row_count, count(*) AS page_visits,
       sum(visit_value) AS total_value
FROM visit_page_values
GROUP BY ALL
UNION ALL
SELECT 'page_stats', page_type, count(*), CAST(sum(n) AS BIGINT), sum(n * mean_value)
FROM page_diagnostics
GROUP BY ALL
