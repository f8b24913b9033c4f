SELECT * FROM page_diagnostics
