SELECT date_trunc('hour', received_at) AS hour_start,
       count(*) AS n_rows,
       count(DISTINCT feed_id) AS n_deliveries,
       count(DISTINCT feed_id) FILTER (family IS NULL OR sales IS NULL OR onpromotion IS NULL) AS n_incomplete,
       count(DISTINCT feed_id) FILTER (received_at::DATE - date >= 2) AS n_late,
       count(DISTINCT feed_id) FILTER (store_nbr NOT IN (SELECT store_nbr FROM stores)) AS n_unknown_store
FROM sales_feed
GROUP BY 1
