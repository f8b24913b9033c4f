SELECT * EXCLUDE (reload) FROM previous_pages WHERE NOT reload
