SELECT v.*, e.event_time, e.request, e.page_type, e.page_id
FROM counted_visits v
JOIN collapse_reloads e
  ON e.user_id = v.user_id AND e.event_time >= v.visit_start - 60 AND e.event_time < v.visit_end
