SELECT v.*, e.event, e.event_time, e.price
FROM counted_visits v
JOIN priced_clicks e
  ON e.user_id = v.user_id AND e.event_time >= v.visit_start AND e.event_time < v.visit_end
