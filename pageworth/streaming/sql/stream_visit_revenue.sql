SELECT visit_id, user_id, count(*) FILTER (event = 'cpc click') AS cpc_count,
       count(*) FILTER (event = 'cpa click') AS cpa_count, coalesce(sum(price), 0) AS revenue
FROM held_clicks
GROUP BY ALL
