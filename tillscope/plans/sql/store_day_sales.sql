SELECT store_nbr, date, count(*) AS n_records, sum(sales) AS sales FROM clean_sales GROUP BY store_nbr, date
