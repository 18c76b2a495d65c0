SELECT DISTINCT * FROM daily_sales
