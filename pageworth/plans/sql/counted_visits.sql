SELECT visit_id, user_id, day, utc_start_time AS visit_start, duration AS visit_duration,
       utc_start_time + duration AS visit_end
FROM visits
WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-01' AND user_id <> ''
