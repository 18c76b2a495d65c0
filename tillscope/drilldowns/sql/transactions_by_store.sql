SELECT store_nbr, coalesce(sum(transactions), 0)::BIGINT AS total_transactions
FROM (SELECT DISTINCT store_nbr, date, transactions FROM flagged_wide_sales)
GROUP BY store_nbr
