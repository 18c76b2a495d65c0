SELECT id, date, store_nbr, coalesce(family, 'UNKNOWN') AS family, coalesce(sales, 0) AS sales,
       coalesce(onpromotion, 0) AS onpromotion
FROM clean_sales
