SELECT row_number() OVER (ORDER BY total_sales DESC, store_nbr) AS position, * FROM sales_by_store
