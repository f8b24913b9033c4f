-- Expression: the revenue at or after the view "v" in its visit.
SELECT coalesce(sum(c.price), 0)
FROM held_clicks c
WHERE c.visit_id = v.visit_id AND c.event_time >= v.event_time
