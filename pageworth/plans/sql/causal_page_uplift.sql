SELECT 'main' AS site, * FROM visit_matched_uplift
UNION ALL
SELECT 'outlet' AS site, * FROM {{outlet:visit_matched_uplift}}
