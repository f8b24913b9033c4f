SELECT DISTINCT visit_id FROM held_views
