WITH RECURSIVE bisection(df, t, step) AS (
    SELECT DISTINCT n - 1, CAST(8 AS DOUBLE), CAST(4 AS DOUBLE) FROM page_diagnostics WHERE n >= 2
    UNION ALL
    SELECT df, t + if({{student_t_tail}} > 0.05, step, -step), step / 2
    FROM bisection
    WHERE step > 1e-11
)
SELECT page_type, page_id, n, mean_value, t AS t_critical, t * sd / sqrt(n) AS half_width,
       half_width / nullif(abs(mean_value), 0) AS relative_half_width
FROM page_diagnostics
JOIN bisection ON df = n - 1 AND step <= 1e-11
