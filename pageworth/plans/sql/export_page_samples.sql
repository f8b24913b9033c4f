SELECT page_type, page_id, mean_value, n, sd, list(visit_value ORDER BY visit_value) AS samples
FROM supported_pages
JOIN visit_page_values USING (page_type, page_id)
GROUP BY ALL
