SELECT (row_number() OVER (ORDER BY total_sales DESC, date))::INTEGER AS position, *
FROM (SELECT date, coalesce(sum(sales), 0) AS total_sales FROM clean_sales GROUP BY date)
QUALIFY position <= 10
