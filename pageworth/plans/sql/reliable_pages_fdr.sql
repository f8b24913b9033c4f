WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY p_value) AS place, count(*) OVER () AS tests
    FROM precision_test
    WHERE p_value IS NOT NULL
)
SELECT line_id, page_type, page_id, p_value,
       min(p_value * tests / place) OVER (ORDER BY place DESC) AS q_value,
       q_value < 0.05 AS reliable
FROM ranked
