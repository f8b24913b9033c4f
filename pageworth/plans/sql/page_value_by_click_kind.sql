WITH credited AS (
    SELECT v.visit_id, v.event_time, page_type, page_id,
           coalesce(sum(price) FILTER (event = 'cpc click'), 0) AS cpc,
           coalesce(sum(price) FILTER (event = 'cpa click'), 0) AS cpa
    FROM held_views v
    LEFT JOIN held_clicks c ON c.visit_id = v.visit_id AND c.event_time >= v.event_time
    GROUP BY ALL
), valued AS (
    SELECT visit_id, page_type, page_id, avg(cpc) AS cpc, avg(cpa) AS cpa FROM credited GROUP BY ALL
)
SELECT page_type, page_id, count(*) AS n, avg(cpc) AS cpc_value, avg(cpa) AS cpa_value,
       avg(cpa) / nullif(avg(cpc) + avg(cpa), 0) AS cpa_share
FROM valued
GROUP BY ALL
