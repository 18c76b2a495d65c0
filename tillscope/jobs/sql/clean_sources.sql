SELECT 'daily_sales' AS source, * FROM clean_sales
UNION ALL BY NAME SELECT 'stores' AS source, * FROM clean_stores
UNION ALL BY NAME SELECT 'store_transactions' AS source, * FROM clean_transactions
UNION ALL BY NAME SELECT 'oil_prices' AS source, * FROM clean_oil
UNION ALL BY NAME SELECT 'holiday_events' AS source, * FROM clean_events
