SELECT store_nbr, date, 'store_transactions' AS missing_from, coalesce(sales, 0) AS total_sales, NULL AS transactions
FROM store_day_sales
ANTI JOIN clean_transactions USING (store_nbr, date)
UNION ALL
SELECT store_nbr, date, 'daily_sales', NULL, transactions
FROM clean_transactions
ANTI JOIN store_day_sales USING (store_nbr, date)
