SELECT store_nbr, family, count(*) AS n_values, max(date) AS last_date,
       list_reduce(list(sales ORDER BY date, id), lambda so_far, value: 0.3 * value + 0.7 * so_far) AS level
FROM clean_sales
WHERE sales IS NOT NULL
GROUP BY store_nbr, family
