SELECT year, month, coalesce(sum(sales), 0) / nullif(sum(transactions), 0) AS avg_ticket
FROM (SELECT year, month, store_nbr, date, transactions, sum(sales) AS sales FROM flagged_wide_sales GROUP BY ALL)
GROUP BY year, month
