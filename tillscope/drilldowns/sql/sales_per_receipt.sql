SELECT id, date, store_nbr, family, sales, sales / nullif(transactions, 0) AS per_receipt FROM sales_with_transactions
