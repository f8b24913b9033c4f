WITH ceilings AS (
    SELECT page_type, quantile_cont(visit_value, 0.99) AS ceiling
    FROM visit_page_values
    GROUP BY ALL
), held_down AS (
    SELECT page_type, page_id, ceiling, v.visit_value AS observed,
           least(v.visit_value, ceiling) AS visit_value
    FROM visit_page_values v
    JOIN ceilings USING (page_type)
)
SELECT page_type, page_id, ceiling, count(*) AS n, avg(observed) AS mean_value,
       avg(visit_value) AS winsorized_value, {{sd_of_values}} AS winsorized_sd
FROM held_down
GROUP BY ALL
