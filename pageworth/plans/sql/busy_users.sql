WITH days AS (
    SELECT user_id, CAST(sum("load") AS BIGINT) AS "load", count(DISTINCT day) AS busy_days,
           min(day) AS first_day, max(day) AS last_day
    FROM profile_logs
    WHERE span = 'history'
    GROUP BY ALL
), peaks AS (
    SELECT user_id, max(total) FILTER (span = 'slice') AS slice_load,
           max(total) FILTER (span = 'second') AS second_load,
           max(total) FILTER (span = 'stray') AS stray_load
    FROM (SELECT user_id, span, start, CAST(sum("load") AS BIGINT) AS total
          FROM profile_logs GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM days JOIN peaks USING (user_id)
