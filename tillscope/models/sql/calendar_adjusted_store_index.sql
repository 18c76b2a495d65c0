WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, store_nbr, date, ln(sales) AS y, 0::DOUBLE AS store_effect FROM store_day_sales WHERE sales > 0
    UNION ALL
    SELECT sweep + 1, store_nbr, date, y, avg(y - date_effect) OVER (PARTITION BY store_nbr)
    FROM (SELECT *, avg(y - store_effect) OVER (PARTITION BY date) AS date_effect FROM sweeps WHERE sweep < 10)
)
SELECT store_nbr, count(*) AS n_days, exp(max(store_effect)) AS sales_index FROM sweeps WHERE sweep = 10 GROUP BY ALL
