WITH totals AS (
    SELECT store_nbr, year, month, coalesce(sum(sales), 0) AS total_sales FROM flagged_wide_sales GROUP BY ALL
)
SELECT t.*, p.total_sales AS prior_sales, (t.total_sales - prior_sales) / nullif(prior_sales, 0) * 100 AS pct_change
FROM totals t
LEFT JOIN totals p ON p.store_nbr = t.store_nbr AND p.year = t.year - 1 AND p.month = t.month
