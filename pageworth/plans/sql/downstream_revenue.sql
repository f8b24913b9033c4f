SELECT visit_id, user_id, event_time, page_type, page_id, {{later_revenue}} AS downstream_revenue
FROM held_views v
