SELECT date, store_nbr, family, count(*) AS n_records, min(id) AS first_id, max(id) AS last_id,
       min(sales) AS min_sales, max(sales) AS max_sales
FROM clean_sales
GROUP BY ALL
HAVING n_records > 1
