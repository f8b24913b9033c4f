WITH seen AS (
    SELECT page_type, page_id, landing_type, revenue, s.views, s.views - v.views AS other_views
    FROM visit_page_values v
    JOIN visit_summary s USING (visit_id)
), everyone AS (
    SELECT landing_type, views, count(*) AS n, sum(revenue) AS total,
           coalesce(var_samp(revenue), 0) AS spread
    FROM visit_summary
    GROUP BY ALL
), viewers AS (
    SELECT page_type, page_id, landing_type, views, count(*) AS n, sum(revenue) AS total
    FROM seen
    GROUP BY ALL
), compared AS (
    SELECT page_type, page_id, revenue, spread, nullif(e.n - coalesce(w.n, 0), 0) AS controls,
           (e.total - coalesce(w.total, 0)) / controls AS baseline,
           avg(revenue) OVER alike AS usual, count(*) OVER alike AS peers
    FROM (SELECT * REPLACE (other_views AS views) FROM seen)
    LEFT JOIN everyone e USING (landing_type, views)
    LEFT JOIN viewers w USING (page_type, page_id, landing_type, views)
    WINDOW alike AS (PARTITION BY page_type, page_id, landing_type, views)
), estimates AS (
    SELECT page_type, page_id, count(*) AS visits, count(controls) AS matched_visits,
           avg(revenue) FILTER (controls > 0) AS observed, avg(baseline) AS expected,
           sum(pow(revenue - usual, 2) + spread / peers + spread * peers / controls) AS noise
    FROM compared
    GROUP BY ALL
)
SELECT page_type, page_id, visits, matched_visits,
       if(abs(observed) < 1e-6, 0, observed) AS observed_value,
       if(abs(expected) < 1e-6, 0, expected) AS baseline_value,
       if(abs(observed - expected) < 1e-6, 0, observed - expected) AS uplift,
       CASE WHEN matched_visits < 2 THEN NULL WHEN sqrt(noise) / matched_visits < 1e-6 THEN 0
            ELSE sqrt(noise) / matched_visits END AS standard_error
FROM estimates
