SELECT type, avg(sales) AS avg_sales FROM flagged_wide_sales GROUP BY type
