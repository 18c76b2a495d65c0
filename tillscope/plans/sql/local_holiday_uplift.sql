SELECT city,
       avg(sales) FILTER (n_events > 0) AS avg_holiday,
       avg(sales) FILTER (n_events = 0) AS avg_normal,
       (avg_holiday - avg_normal) / nullif(avg_normal, 0) * 100 AS pct_change
FROM scoped_holiday_sales
JOIN clean_stores USING (store_nbr)
WHERE city IS NOT NULL AND holiday_scope IS DISTINCT FROM 'National'
GROUP BY city
