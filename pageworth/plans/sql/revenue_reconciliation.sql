WITH first_views AS (
    SELECT visit_id, min(event_time) AS first_view FROM held_views GROUP BY ALL
), holders AS (
    SELECT user_id, event_time, count(DISTINCT visit_id) AS holder_count,
           bool_or(first_view <= event_time) AS credited
    FROM held_clicks
    LEFT JOIN first_views USING (visit_id)
    GROUP BY ALL
)
SELECT CAST(make_timestamp((event_time + 3 * 3600) * 1000000) AS DATE) AS click_date, event,
       CASE
           WHEN credited THEN 'credited'
           WHEN holder_count > 0 THEN 'no_earlier_view'
           ELSE 'outside_visits'
       END AS outcome,
       count(*) AS click_count, coalesce(sum(price), 0) AS revenue,
       coalesce(sum(price * holder_count), 0) AS timeline_revenue
FROM priced_clicks
LEFT JOIN holders USING (user_id, event_time)
GROUP BY ALL
