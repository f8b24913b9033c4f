WITH leaders AS (
    SELECT page_type, page_id, user_id AS top_user_id
    FROM visit_page_values
    GROUP BY page_type, page_id, user_id
    QUALIFY row_number() OVER (
        PARTITION BY page_type, page_id ORDER BY round(sum(visit_value), 6) DESC, user_id
    ) = 1
)
SELECT page_type, page_id, count(DISTINCT user_id) AS users, avg(visit_value) AS mean_value,
       top_user_id, sum(visit_value) FILTER (user_id = top_user_id) / sum(visit_value) AS top_share,
       avg(visit_value) FILTER (user_id <> top_user_id) AS value_without
FROM visit_page_values
JOIN leaders USING (page_type, page_id)
GROUP BY ALL
HAVING users >= 2 AND mean_value > 0
