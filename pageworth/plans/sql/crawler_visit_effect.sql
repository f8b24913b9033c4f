WITH judged AS (
    SELECT *, sum(views) OVER (PARTITION BY visit_id) > 200 AS crawled FROM visit_page_values
)
SELECT page_type, page_id, count(*) AS n, avg(visit_value) AS mean_value,
       count(*) FILTER (crawled) AS crawler_visits,
       avg(visit_value) FILTER (NOT crawled) AS value_without_crawlers
FROM judged
GROUP BY ALL
