SELECT family, year,
       (row_number() OVER (PARTITION BY family, year ORDER BY total_sales DESC, store_nbr))::INTEGER AS position,
       store_nbr, total_sales
FROM (SELECT family, year, store_nbr, coalesce(sum(sales), 0) AS total_sales FROM flagged_wide_sales GROUP BY ALL)
QUALIFY position <= 10
