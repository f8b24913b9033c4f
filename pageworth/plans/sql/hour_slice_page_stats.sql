WITH kept AS (
    SELECT * FROM dated_views WHERE hour = 4 QUALIFY {{starts_run}}
), held AS (
    SELECT visit_id, event_time, page_type, page_id
    FROM counted_visits
    JOIN kept USING (user_id)
    WHERE event_time >= visit_start - 60 AND event_time < visit_end
), valued AS (
    SELECT visit_id, page_type, page_id, avg({{later_revenue}}) AS visit_value
    FROM held v
    GROUP BY visit_id, page_type, page_id
)
SELECT page_type, page_id, avg(visit_value) AS mean_value, count(*) AS n,
       count(*) FILTER (visit_value > 0) AS n_positive, {{sd_of_values}} AS sd
FROM valued
GROUP BY ALL
