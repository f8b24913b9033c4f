WITH allowances AS (
    SELECT *, unnest([0, 30, 60, 120, 300]) AS grace_s FROM counted_visits
), held AS (
    SELECT grace_s, visit_id, event_time, page_type, page_id
    FROM allowances
    JOIN collapse_reloads USING (user_id)
    WHERE event_time >= visit_start - grace_s AND event_time < visit_end
), valued AS (
    SELECT grace_s, visit_id, page_type, page_id, avg({{later_revenue}}) AS visit_value
    FROM held v
    GROUP BY grace_s, visit_id, page_type, page_id
)
SELECT grace_s, page_type, page_id, count(*) AS n, avg(visit_value) AS mean_value
FROM valued
GROUP BY ALL
