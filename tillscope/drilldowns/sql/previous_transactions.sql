SELECT *, lag(transactions) OVER (PARTITION BY store_nbr ORDER BY date) AS previous FROM clean_transactions
