WITH comparable AS (
    SELECT d.store_nbr, d.date, d.sales AS total_sales, avg(e.sales) AS baseline
    FROM (SELECT *, date - unnest([7, 14, 21, 28]) AS earlier FROM store_day_sales) d
    JOIN store_day_sales e ON e.store_nbr = d.store_nbr AND e.date = d.earlier
    GROUP BY ALL
    HAVING count(e.sales) >= 3 AND baseline > 0
)
SELECT *, if(total_sales > baseline, 'high', 'low') AS direction
FROM comparable
WHERE total_sales > 2 * baseline OR total_sales < baseline / 2
