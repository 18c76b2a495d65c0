SELECT family, isodow(date)::INTEGER AS weekday, avg(sales) AS avg_sales,
       avg(sales) / nullif(any_value(family_mean), 0) AS weekday_index
FROM (SELECT family, date, sales, avg(sales) OVER (PARTITION BY family) AS family_mean FROM flagged_wide_sales)
GROUP BY ALL
