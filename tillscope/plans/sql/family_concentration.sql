SELECT family,
       (row_number() OVER ranking)::INTEGER AS position,
       total_sales,
       total_sales / nullif(sum(total_sales) OVER (), 0) * 100 AS share_pct,
       sum(total_sales) OVER ranking / nullif(sum(total_sales) OVER (), 0) * 100 AS cumulative_pct,
       (total_sales - lead(total_sales) OVER ranking) / nullif(lead(total_sales) OVER ranking, 0) * 100 AS lead_pct
FROM sales_by_family
WINDOW ranking AS (ORDER BY total_sales DESC, family NULLS LAST)
