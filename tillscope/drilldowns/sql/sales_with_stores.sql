SELECT * FROM clean_sales LEFT JOIN clean_stores USING (store_nbr)
