SELECT city, year, month, coalesce(sum(sales), 0) AS total_sales, avg(dcoilwtico) AS avg_oil
FROM flagged_wide_sales
GROUP BY city, year, month
