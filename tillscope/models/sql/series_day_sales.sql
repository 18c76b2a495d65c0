SELECT store_nbr, family, date, sum(sales) AS sales FROM clean_sales WHERE sales IS NOT NULL GROUP BY ALL
