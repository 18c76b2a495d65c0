SELECT type, cluster, count(*) AS n_stores, sum(total_sales) AS total_sales,
       sum(total_transactions)::BIGINT AS total_transactions,
       sum(total_sales) / nullif(sum(total_transactions), 0) AS avg_ticket
FROM store_ticket
LEFT JOIN clean_stores USING (store_nbr)
GROUP BY type, cluster
