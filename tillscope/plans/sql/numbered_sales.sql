SELECT id, date, store_nbr, family, sales,
       row_number() OVER (PARTITION BY store_nbr, family ORDER BY date, id) AS position
FROM clean_sales
