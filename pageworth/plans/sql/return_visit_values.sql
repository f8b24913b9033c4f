WITH weeks AS (
    SELECT visit_id,
           EXISTS (
               SELECT 1 FROM counted_visits o
               WHERE o.user_id = v.user_id AND o.visit_id <> v.visit_id
                 AND o.visit_start >= v.visit_end AND o.visit_start < v.visit_end + 604800
           ) AS came_back,
           (
               SELECT coalesce(sum(price), 0) FROM priced_clicks c
               WHERE c.user_id = v.user_id
                 AND c.event_time >= v.visit_end AND c.event_time < v.visit_end + 604800
           ) AS later
    FROM counted_visits v
    WHERE day <= DATE '2016-11-24'
)
SELECT page_type, page_id, count(*) AS n, count(came_back) AS followed,
       avg(came_back::INTEGER) AS return_share,
       avg(visit_value) FILTER (came_back IS NOT NULL) AS same_visit_value,
       avg(later) AS later_value
FROM visit_page_values
LEFT JOIN weeks USING (visit_id)
GROUP BY ALL
