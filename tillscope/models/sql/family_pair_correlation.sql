SELECT a.family AS family_a, b.family AS family_b, count(*) AS n_store_days,
       nullif(corr(a.sales, b.sales), 'NaN'::DOUBLE) AS correlation
FROM series_day_sales a
JOIN series_day_sales b ON a.store_nbr = b.store_nbr AND a.date = b.date AND a.family < b.family
GROUP BY ALL
