WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT visit_id, user_id, page_type || ':' || page_id AS page, downstream_revenue AS revenue,
           row_number() OVER (PARTITION BY visit_id ORDER BY event_time, page_type, page_id) AS place
    FROM downstream_revenue
),
needed AS MATERIALIZED (SELECT greatest(3, count(DISTINCT visit_id) / 10000) AS enough FROM numbered),
runs AS (
    SELECT visit_id, user_id, place, revenue, page AS path, 1 AS length FROM numbered
    UNION ALL
    SELECT n.visit_id, n.user_id, n.place, n.revenue, r.path || '#' || n.page, r.length + 1
    FROM runs r
    JOIN numbered n ON n.visit_id = r.visit_id AND n.place = r.place + 1
    QUALIFY count(DISTINCT n.visit_id) OVER (PARTITION BY r.path, n.page)
        >= (SELECT enough FROM needed)
),
first_runs AS (
    SELECT path, length, visit_id, user_id, arg_min(revenue, place) AS first_revenue
    FROM runs
    WHERE length >= 3
    GROUP BY ALL
)
SELECT path, length, count(*) AS visits, count(DISTINCT user_id) AS users,
       avg(first_revenue) AS mean_downstream
FROM first_runs
GROUP BY ALL
