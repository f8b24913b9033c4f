SELECT *, lag(page_type) OVER history AS prev_page_type, lag(page_id) OVER history AS prev_page_id,
       coalesce(page_type = prev_page_type AND page_id = prev_page_id, false) AS reload
FROM classified_views
WINDOW history AS (PARTITION BY user_id ORDER BY event_time, page_type, page_id, request)
