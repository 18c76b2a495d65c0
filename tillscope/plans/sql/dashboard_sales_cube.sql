SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS place_level,
       CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS time_level,
       CASE grouping(family) WHEN 0 THEN 'family' ELSE 'all' END AS family_level,
       state, city, year, month, family,
       count(*) AS n_rows, coalesce(sum(sales), 0) AS total_sales, avg(sales) AS avg_sales
FROM flagged_wide_sales
GROUP BY ROLLUP (state, city), ROLLUP (year, month), ROLLUP (family)
HAVING n_rows > 0
