WITH seconds AS (
    SELECT visit_id, event_time AS click_time, sum(price) AS price FROM held_clicks GROUP BY ALL
), candidates AS (
    SELECT page_type, page_id, price,
           row_number() OVER (click ORDER BY event_time, page_type, page_id) AS place,
           count(*) OVER click AS places
    FROM held_views v
    LEFT JOIN seconds c ON c.visit_id = v.visit_id AND click_time >= event_time
    WINDOW click AS (PARTITION BY v.visit_id, click_time)
)
SELECT page_type, page_id,
       coalesce(sum(price) FILTER (place = 1), 0) AS first_touch,
       coalesce(sum(price) FILTER (place = places), 0) AS last_touch,
       coalesce(sum(price / places), 0) AS even_split
FROM candidates
GROUP BY ALL
