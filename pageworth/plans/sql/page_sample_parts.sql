SELECT page_type, page_id, part, list(visit_value ORDER BY visit_value) AS samples
FROM (
    SELECT page_type, page_id, visit_value,
           (row_number() OVER (PARTITION BY page_type, page_id ORDER BY visit_value) - 1) // 100000
               AS part
    FROM supported_pages
    JOIN visit_page_values USING (page_type, page_id)
)
GROUP BY ALL
