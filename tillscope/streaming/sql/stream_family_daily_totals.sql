SELECT date, family, count(*) AS n_records, coalesce(sum(sales), 0) AS total_sales FROM newest_deliveries GROUP BY ALL
