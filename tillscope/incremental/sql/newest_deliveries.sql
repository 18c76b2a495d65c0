SELECT id, date, store_nbr, family, sales, onpromotion, feed_id, received_at
FROM sales_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, feed_id DESC) = 1
