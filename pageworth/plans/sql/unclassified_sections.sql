WITH missed AS (
    SELECT user_id, path, split_part(if(starts_with(path, '/'), path[2:], path), '/', 1) AS section,
           count(*) OVER (PARTITION BY path) AS path_requests
    FROM requests_with_pages
    WHERE day BETWEEN DATE '2016-10-31' AND DATE '2016-12-02' AND status = '200' AND user_id <> ''
      AND event_time IS NOT NULL AND request IS NOT NULL AND page_type IS NULL
)
SELECT section, count(*) AS requests, count(DISTINCT user_id) AS users,
       count(DISTINCT path) AS paths, first(path ORDER BY path_requests DESC, path) AS top_path
FROM missed
GROUP BY ALL
