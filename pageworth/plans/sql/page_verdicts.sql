SELECT stats.*, p_value, reliable, stats.n > 1000 AND stats.mean_value > 0 AS supported,
       CASE
           WHEN stats.mean_value <= 0 THEN 'below_minimum'
           WHEN supported THEN if(reliable, 'trusted', 'imprecise')
           ELSE if(reliable, 'thin', 'unknown')
       END AS verdict,
       CASE
           WHEN verdict = 'below_minimum' THEN NULL
           WHEN reliable THEN greatest(1001 - stats.n, 0)
           WHEN needs.visits_needed IS NOT NULL THEN greatest(needs.visits_needed, 1001) - stats.n
       END AS missing_visits
FROM page_diagnostics AS stats
JOIN page_precision_screen USING (page_type, page_id)
LEFT JOIN visits_needed AS needs USING (page_type, page_id)
