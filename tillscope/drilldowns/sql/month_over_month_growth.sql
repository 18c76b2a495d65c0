WITH totals AS (SELECT family, year, month, coalesce(sum(sales), 0) AS total_sales FROM flagged_wide_sales GROUP BY ALL)
SELECT t.*, (t.total_sales - p.total_sales) / nullif(p.total_sales, 0) * 100 AS pct_change
FROM totals t
LEFT JOIN totals p ON p.family IS NOT DISTINCT FROM t.family AND p.year * 12 + p.month = t.year * 12 + t.month - 1
