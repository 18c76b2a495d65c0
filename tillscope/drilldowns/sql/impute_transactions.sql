SELECT date, store_nbr, imputed AS transactions, e.transactions IS NULL AS was_missing FROM estimated_transactions e
