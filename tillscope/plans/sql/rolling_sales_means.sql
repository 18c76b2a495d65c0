SELECT id, date, store_nbr, family, sales,
       avg(sales) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS avg_7d,
       avg(sales) OVER (series RANGE INTERVAL 27 DAYS PRECEDING) AS avg_28d
FROM clean_sales
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY date)
