-- Every row of the access log with its path and, if it names one, its page.
WITH paths AS (
    SELECT *, regexp_extract(request, '^[^?#]*') AS path FROM page_views
), typed AS (
    SELECT *,
           CASE
               WHEN regexp_matches(path, '^/product.*/[0-9]') THEN 1
               WHEN regexp_matches(path, '^/catalog/[0-9]+/list') THEN 2
               WHEN regexp_matches(path, '^/catalog/[0-9]') THEN 3
               WHEN starts_with(path, '/offer/') THEN 4
               WHEN starts_with(path, '/collections/') THEN 5
               WHEN starts_with(path, '/brands/') THEN 6
               WHEN starts_with(path, '/articles/') THEN 7
           END AS page_type
    FROM paths
)
SELECT *,
       CAST(floor(epoch(eventtime)) AS BIGINT) - 3 * 3600 AS event_time,
       CASE
           WHEN page_type = 1 THEN regexp_extract(path, '^/product.*/([0-9]+)', 1)
           WHEN page_type <= 3 THEN regexp_extract(path, '[0-9]+')
           WHEN page_type <= 7 THEN regexp_extract(path, '^/[a-z]+/(.*)', 1)
       END AS page_id
FROM typed
