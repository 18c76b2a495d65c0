SELECT result, n_rows, coalesce(measure_total, 0) AS measure_total FROM result_figures
