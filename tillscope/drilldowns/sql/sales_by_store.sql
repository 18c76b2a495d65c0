SELECT store_nbr, coalesce(sum(sales), 0) AS total_sales FROM flagged_wide_sales GROUP BY store_nbr
