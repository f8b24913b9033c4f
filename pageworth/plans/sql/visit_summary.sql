WITH viewed AS (
    SELECT visit_id, count(*) AS views, count(DISTINCT (page_type, page_id)) AS distinct_pages,
           first(page_type ORDER BY event_time, page_type, page_id) AS landing_type,
           first(page_id ORDER BY event_time, page_type, page_id) AS landing_id
    FROM held_views
    GROUP BY ALL
), clicked AS (
    SELECT visit_id, count(*) FILTER (event = 'cpc click') AS cpc_count,
           count(*) FILTER (event = 'cpa click') AS cpa_count, sum(price) AS revenue
    FROM held_clicks
    GROUP BY ALL
)
SELECT visit_id, user_id, day, coalesce(views, 0) AS views,
       coalesce(distinct_pages, 0) AS distinct_pages, coalesce(cpc_count, 0) AS cpc_count,
       coalesce(cpa_count, 0) AS cpa_count, coalesce(revenue, 0) AS revenue,
       landing_type, landing_id
FROM counted_visits
LEFT JOIN viewed USING (visit_id)
LEFT JOIN clicked USING (visit_id)
