SELECT 'daily_sales' AS table_name, min(date)::VARCHAR AS min_date, max(date)::VARCHAR AS max_date FROM daily_sales
UNION ALL SELECT 'store_transactions', min(date)::VARCHAR, max(date)::VARCHAR FROM store_transactions
UNION ALL SELECT 'oil_prices', min(date)::VARCHAR, max(date)::VARCHAR FROM oil_prices
UNION ALL SELECT 'holiday_events', min(date)::VARCHAR, max(date)::VARCHAR FROM holiday_events
