SELECT a.family, year(a.date)::INTEGER AS year, month(a.date)::INTEGER AS month,
       count(*) AS n_scored,
       avg(abs(f.sales - a.sales)) AS mae,
       sqrt(avg((ln(1 + greatest(f.sales, 0)) - ln(1 + greatest(a.sales, 0))) ** 2)) AS rmsle
FROM series_day_sales a
JOIN series_day_sales f ON f.store_nbr = a.store_nbr AND f.family IS NOT DISTINCT FROM a.family AND f.date = a.date - 7
GROUP BY ALL
