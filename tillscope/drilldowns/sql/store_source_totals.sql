SELECT *
FROM (SELECT store_nbr, coalesce(sum(sales), 0) AS total_sales FROM clean_sales GROUP BY store_nbr)
JOIN (SELECT store_nbr, coalesce(sum(transactions), 0)::BIGINT AS total_transactions
      FROM clean_transactions GROUP BY store_nbr) USING (store_nbr)
