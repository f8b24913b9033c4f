SELECT page_type, page_id, mean_value, n, sd FROM page_diagnostics WHERE n > 1000 AND mean_value > 0
