SELECT user_id, event_time, request, page_type, page_id FROM dated_views
