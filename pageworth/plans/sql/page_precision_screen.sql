WITH tests AS (
    SELECT *, 0.1 * mean_value / (nullif(sd, 0) / sqrt(n)) AS t, nullif(n - 1, 0) AS df
    FROM page_diagnostics
), tails AS (
    SELECT page_type, page_id, mean_value, n, sd, if(sd = 0, 0, {{student_t_tail}}) AS p_value
    FROM tests
)
SELECT *, coalesce(p_value < 0.05, false) AS reliable FROM tails
