SELECT DISTINCT table_name, n_rows, n_cols FROM quality_report
