SELECT a.visit_id, b.visit_id AS other_visit_id, a.user_id,
       least(a.visit_end, b.visit_end) - greatest(a.visit_start, b.visit_start) + 60
           AS view_overlap_s,
       greatest(view_overlap_s - 60, 0) AS click_overlap_s
FROM counted_visits a
JOIN counted_visits b ON a.user_id = b.user_id AND a.visit_id < b.visit_id
WHERE a.visit_end IS NOT NULL AND b.visit_end IS NOT NULL AND view_overlap_s > 0
