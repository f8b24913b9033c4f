WITH ranked AS (
    SELECT user_id,
           CAST(row_number() OVER (ORDER BY count(*) DESC, user_id) AS INTEGER) AS user_rank,
           count(*) AS views, count(*) / sum(count(*)) OVER () AS view_share
    FROM classified_views
    GROUP BY user_id
)
SELECT *,
       (SELECT count(*) FROM collapse_reloads WHERE user_id = r.user_id) AS kept_views,
       (SELECT count(*) FROM counted_visits WHERE user_id = r.user_id) AS visits,
       (SELECT coalesce(sum(price), 0) FROM priced_clicks WHERE user_id = r.user_id) AS revenue
FROM ranked r
WHERE user_rank <= 100
