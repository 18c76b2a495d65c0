WITH totals AS (
    SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, store_nbr, coalesce(sum(sales), 0) AS total_sales
    FROM clean_sales
    GROUP BY ALL
)
SELECT year, month,
       (row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC, store_nbr))::INTEGER AS position,
       store_nbr, total_sales
FROM totals
QUALIFY position <= 10
