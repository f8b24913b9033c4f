SELECT day, page_type, page_id, avg(visit_value) AS mean_value, count(*) AS n,
       count(*) FILTER (visit_value > 0) AS n_positive, {{sd_of_values}} AS sd
FROM visit_page_values
GROUP BY ALL
