WITH tests AS (
    SELECT *, if(n >= 2, n - 1, NULL) AS df, 0.1 * mean_value / (nullif(sd, 0) / sqrt(df + 1)) AS t
    FROM read_stats_export
)
SELECT line_id, page_type, page_id, t, if(sd = 0, 0, {{student_t_tail}}) AS p_value FROM tests
