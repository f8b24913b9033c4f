WITH sizes AS (
    SELECT *, CAST(floor(pow(1.959963984 * sd / (0.1 * mean_value), 2)) AS BIGINT)
              + unnest(range(10)) AS k
    FROM page_precision_screen
    WHERE p_value >= 0.05 AND mean_value > 0
), tests AS (
    SELECT *, 0.1 * mean_value / (sd / sqrt(k)) AS t, k - 1 AS df FROM sizes WHERE k >= 2
)
SELECT page_type, page_id, n, mean_value, sd, min(k) AS visits_needed
FROM tests
WHERE {{student_t_tail}} < 0.05
GROUP BY ALL
