SELECT visit_id, event_time, page_type, page_id
FROM counted_visits
JOIN classified_views USING (user_id)
WHERE event_time >= visit_start - 60 AND event_time < visit_end
