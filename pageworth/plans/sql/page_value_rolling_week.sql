WITH daily AS (
    SELECT page_type, page_id, day, count(*) AS n, sum(visit_value) AS total
    FROM visit_page_values
    GROUP BY ALL
)
SELECT page_type, page_id, today.day, today.n, today.total / today.n AS mean_value,
       CAST(sum(other.n) AS BIGINT) AS week_n, sum(other.total) / sum(other.n) AS week_value
FROM daily today
JOIN daily other USING (page_type, page_id)
WHERE other.day BETWEEN today.day - 6 AND today.day
GROUP BY ALL
