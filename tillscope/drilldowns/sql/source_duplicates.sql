SELECT DISTINCT table_name, n_duplicated FROM quality_report
