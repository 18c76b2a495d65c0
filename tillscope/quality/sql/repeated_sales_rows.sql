SELECT *, count(*) AS n_copies FROM daily_sales GROUP BY ALL HAVING n_copies > 1
