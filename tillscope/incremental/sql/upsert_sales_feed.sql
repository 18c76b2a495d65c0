SELECT * EXCLUDE (received_at) FROM newest_deliveries
UNION ALL
SELECT *, NULL FROM clean_sales WHERE id NOT IN (SELECT id FROM sales_feed)
