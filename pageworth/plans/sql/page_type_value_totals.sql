WITH valued AS (
    SELECT visit_id, user_id, page_type, day,
           count(*) AS views, avg(downstream_revenue) AS visit_value
    FROM downstream_revenue
    JOIN counted_visits USING (visit_id, user_id)
    GROUP BY visit_id, user_id, CUBE (page_type, day)
)
SELECT page_type, day, CAST(sum(views) AS BIGINT) AS views, count(*) AS visits,
       count(DISTINCT user_id) AS users, avg(visit_value) AS mean_value
FROM valued
GROUP BY ALL
