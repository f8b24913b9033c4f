WITH raw AS (
    SELECT 'page_views' AS log, day, user_id, eventtime IS NOT NULL AS timed,
           CASE
               WHEN status IS DISTINCT FROM '200' THEN 'bad_status'
               WHEN page_type IS NULL THEN 'no_page'
               ELSE 'classified'
           END AS verdict
    FROM requests_with_pages
    UNION ALL
    SELECT log, day, cookie, eventtime IS NOT NULL,
           CASE
               WHEN "filter" <> 0 THEN 'fraud'
               WHEN state IS DISTINCT FROM 1 THEN 'staff'
               WHEN type_id <> 0 THEN 'not_cart'
               ELSE 'kept'
           END
    FROM (
        SELECT 'cpc_clicks' AS log, * FROM cpc_clicks
        UNION ALL BY NAME
        SELECT 'cpa_clicks' AS log, * FROM cpa_clicks
    )
    UNION ALL
    SELECT 'visits', day, user_id, utc_start_time IS NOT NULL AND duration IS NOT NULL, 'kept'
    FROM visits
), outcomes AS (
    SELECT log,
           CASE
               WHEN day IS NULL OR day < DATE '2016-10-31'
                 OR day > if(log = 'visits', DATE '2016-12-01', DATE '2016-12-02')
               THEN 'out_of_range'
               WHEN user_id IS NULL OR user_id = '' THEN 'no_user'
               WHEN NOT timed THEN 'no_time'
               ELSE verdict
           END AS outcome
    FROM raw
    WHERE outcome <> 'classified'
    UNION ALL
    SELECT 'page_views', if({{starts_run}}, 'kept', 'reload') FROM classified_views
)
SELECT log, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY log) AS share
FROM outcomes
GROUP BY log, outcome
