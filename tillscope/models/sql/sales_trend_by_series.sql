SELECT store_nbr, family, count(*) AS n_values,
       CASE WHEN min(day) < max(day) THEN regr_slope(sales, day) END AS slope_per_day,
       avg(sales) + slope_per_day * (max(day) - avg(day)) AS fitted_last
FROM (SELECT *, date - DATE '2000-01-01' AS day FROM clean_sales WHERE sales IS NOT NULL)
GROUP BY store_nbr, family
