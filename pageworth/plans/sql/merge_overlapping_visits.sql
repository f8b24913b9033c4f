WITH lasting AS (
    SELECT * FROM counted_visits WHERE visit_end > visit_start
), openings AS (
    SELECT DISTINCT user_id, visit_start
    FROM lasting v
    WHERE NOT EXISTS (
        SELECT 1 FROM lasting other
        WHERE other.user_id = v.user_id
          AND other.visit_start < v.visit_start AND other.visit_end > v.visit_start
    )
)
SELECT min(v.visit_id) AS visit_id, o.user_id, o.visit_start,
       max(v.visit_end) - o.visit_start AS visit_duration, count(*) AS members
FROM lasting v
ASOF JOIN openings o ON v.user_id = o.user_id AND v.visit_start >= o.visit_start
GROUP BY o.user_id, o.visit_start
