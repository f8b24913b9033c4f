WITH totals AS (
    SELECT page_type, page_id, count(*) AS n, sum(visit_value) AS total_value
    FROM visit_page_values
    GROUP BY ALL
)
SELECT page_type, page_id, CAST(row_number() OVER ranking AS INTEGER) AS page_rank, n, total_value,
       total_value / n AS mean_value
FROM totals
WHERE total_value > 0
WINDOW ranking AS (PARTITION BY page_type ORDER BY round(total_value, 6) DESC, page_id)
QUALIFY page_rank <= 10
