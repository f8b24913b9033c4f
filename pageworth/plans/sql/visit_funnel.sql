WITH browsing AS (
    SELECT visit_id, day, min(event_time) FILTER (page_type IN (2, 3)) AS browsed_at
    FROM held_views
    GROUP BY ALL
), considering AS (
    SELECT visit_id, min(event_time) AS considered_at
    FROM held_views
    JOIN browsing USING (visit_id)
    WHERE page_type IN (1, 4) AND event_time >= browsed_at
    GROUP BY ALL
), clicking AS (
    SELECT visit_id, bool_or(event = 'cpa click') AS with_cart
    FROM held_clicks
    JOIN considering USING (visit_id)
    WHERE event_time >= considered_at
    GROUP BY ALL
)
SELECT day, count(*) AS viewed, count(browsed_at) AS browsed, count(considered_at) AS considered,
       count(with_cart) AS clicked, count(*) FILTER (with_cart) AS carted
FROM browsing
LEFT JOIN considering USING (visit_id)
LEFT JOIN clicking USING (visit_id)
GROUP BY ALL
