SELECT page_type, page_id, count(*) AS n,
       quantile_cont(visit_value, 0.025) AS low_value,
       quantile_cont(visit_value, 0.5) AS median_value,
       quantile_cont(visit_value, 0.975) AS high_value
FROM visit_page_values
GROUP BY ALL
