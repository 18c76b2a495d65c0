SELECT * FROM clean_sales LEFT JOIN clean_transactions USING (store_nbr, date)
