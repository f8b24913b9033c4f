SELECT visit_id, page_type, page_id, user_id, day,
       count(*) AS views, avg(downstream_revenue) AS visit_value
FROM downstream_revenue
JOIN counted_visits USING (visit_id, user_id)
GROUP BY ALL
