SELECT CAST(floor(event_time / 3600) AS BIGINT) * 3600 AS hour_start, event,
       count(*) AS click_count, coalesce(sum(price), 0) AS revenue
FROM priced_clicks
GROUP BY ALL
