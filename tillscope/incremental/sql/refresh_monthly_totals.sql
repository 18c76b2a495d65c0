SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, family,
       count(*) AS n_rows, coalesce(sum(sales), 0) AS total_sales
FROM refresh_wide_table
GROUP BY ALL
