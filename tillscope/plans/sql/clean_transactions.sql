SELECT DISTINCT * FROM store_transactions
