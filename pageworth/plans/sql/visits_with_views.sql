SELECT * FROM visit_timeline WHERE visit_id IN (SELECT visit_id FROM held_views)
