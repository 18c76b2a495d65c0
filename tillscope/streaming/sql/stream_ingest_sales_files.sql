SELECT DISTINCT * EXCLUDE (file_id, line_no) FROM ingest_sales_files
