SELECT page_type, page_id, mean_value, n, n_positive, sd, p_value
FROM read_stats_export
JOIN precision_test USING (line_id, page_type, page_id)
WHERE p_value < 0.05
