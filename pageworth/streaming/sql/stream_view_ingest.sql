SELECT day, page_type, count(*) AS views, count(DISTINCT user_id) AS users,
       count(DISTINCT page_id) AS distinct_pages,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM dated_views
GROUP BY ALL
