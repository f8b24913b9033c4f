WITH halves AS (
    SELECT page_type, page_id, day >= DATE '2016-11-16' AS is_after, count(*) AS n,
           avg(visit_value) AS mean, pow({{sd_of_values}}, 2) / count(*) AS noise
    FROM visit_page_values
    GROUP BY ALL
    HAVING count(*) >= 2
), tests AS (
    SELECT page_type, page_id, early.n AS n_before, late.n AS n_after,
           early.mean AS mean_before, late.mean AS mean_after,
           (late.mean - early.mean) / sqrt(nullif(early.noise + late.noise, 0)) AS t,
           pow(early.noise + late.noise, 2) / nullif(
               pow(early.noise, 2) / (early.n - 1) + pow(late.noise, 2) / (late.n - 1), 0
           ) AS df
    FROM halves early
    JOIN halves late USING (page_type, page_id)
    WHERE NOT early.is_after AND late.is_after
)
SELECT * EXCLUDE (t, df), {{student_t_tail}} AS p_value FROM tests
