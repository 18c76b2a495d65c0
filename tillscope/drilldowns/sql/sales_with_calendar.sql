SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month, isodow(date)::INTEGER AS weekday FROM clean_sales
