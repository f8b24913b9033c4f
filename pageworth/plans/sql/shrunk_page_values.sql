WITH priors AS (
    SELECT *, count(*) OVER family AS k, sum(n) OVER family AS total,
           sum(n * mean_value) OVER family / sum(n) OVER family AS prior_value
    FROM page_diagnostics
    WINDOW family AS (PARTITION BY page_type)
), spreads AS (
    SELECT *,
           sum((n - 1) * sd * sd) OVER family / nullif(total - k, 0) AS inside,
           sum(n * pow(mean_value - prior_value, 2)) OVER family AS spread,
           total - sum(n * n) OVER family / total AS exposure
    FROM priors
    WINDOW family AS (PARTITION BY page_type)
), variances AS (
    SELECT *, (spread - (k - 1) * inside) / nullif(exposure, 0) AS among FROM spreads
)
SELECT page_type, page_id, n, mean_value, prior_value,
       if(k > 1 AND among > 0, n * among / (n * among + inside), 0) AS weight,
       weight * mean_value + (1 - weight) * prior_value AS shrunk_value
FROM variances
