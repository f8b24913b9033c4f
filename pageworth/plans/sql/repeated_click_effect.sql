WITH distinct_clicks AS (
    SELECT visit_id, event, event_time, price, count(*) AS times FROM held_clicks GROUP BY ALL
), credited AS (
    SELECT v.visit_id, v.event_time, page_type, page_id,
           coalesce(sum(price * times), 0) AS logged, coalesce(sum(price), 0) AS once
    FROM held_views v
    LEFT JOIN distinct_clicks c ON c.visit_id = v.visit_id AND c.event_time >= v.event_time
    GROUP BY ALL
), valued AS (
    SELECT visit_id, page_type, page_id, avg(logged) AS logged, avg(once) AS once
    FROM credited
    GROUP BY ALL
)
SELECT page_type, page_id, count(*) AS n,
       avg(logged) AS mean_value, avg(once) AS value_without_repeats,
       avg(logged - once) / nullif(avg(logged), 0) AS repeat_share
FROM valued
GROUP BY ALL
