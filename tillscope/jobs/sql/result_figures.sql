-- Per standing result: its rows, the absolute sum of its main measure, and its total sales if it has that column.
SELECT 'sales_by_family' AS result, count(*) AS n_rows, sum(abs(total_sales)) AS measure_total,
       coalesce(sum(total_sales), 0) AS total_sales FROM sales_by_family
UNION ALL SELECT 'top_stores', count(*), sum(abs(total_sales)), coalesce(sum(total_sales), 0) FROM top_stores
UNION ALL SELECT 'bottom_stores', count(*), sum(abs(total_sales)), coalesce(sum(total_sales), 0) FROM bottom_stores
UNION ALL SELECT 'avg_sales_by_city', count(*), sum(abs(avg_sales)), NULL FROM avg_sales_by_city
UNION ALL SELECT 'avg_sales_by_state', count(*), sum(abs(avg_sales)), NULL FROM avg_sales_by_state
UNION ALL SELECT 'sales_by_year', count(*), sum(abs(total_sales)), coalesce(sum(total_sales), 0) FROM sales_by_year
UNION ALL SELECT 'sales_by_month', count(*), sum(abs(total_sales)), coalesce(sum(total_sales), 0) FROM sales_by_month
UNION ALL SELECT 'holiday_vs_normal', count(*), sum(abs(avg_sales)), NULL FROM holiday_vs_normal
UNION ALL SELECT 'holiday_window', count(*), sum(abs(avg_sales)), NULL FROM holiday_window
UNION ALL SELECT 'holiday_sensitivity', count(*), sum(abs(pct_change)), NULL FROM holiday_sensitivity
UNION ALL SELECT 'promotion_matrix', count(DISTINCT [family]), sum(abs(avg_sales)), NULL FROM promotion_matrix
UNION ALL SELECT 'promotion_uplift', count(*), sum(abs(pct_change)), NULL FROM promotion_uplift
UNION ALL SELECT 'oil_sales_correlation', count(*), sum(abs(correlation)), NULL FROM oil_sales_correlation
UNION ALL SELECT 'oil_sales_monthly', count(*), sum(abs(total_sales)), coalesce(sum(total_sales), 0)
          FROM oil_sales_monthly
UNION ALL SELECT 'oil_lag_correlation', count(*), sum(abs(correlation)), NULL FROM oil_lag_correlation
UNION ALL SELECT 'oil_correlation_by_city', count(*), sum(abs(correlation)), NULL FROM oil_correlation_by_city
UNION ALL SELECT 'store_ticket', count(*), sum(abs(avg_ticket)), coalesce(sum(total_sales), 0) FROM store_ticket
UNION ALL SELECT 'top_ticket_stores', count(*), sum(abs(avg_ticket)), coalesce(sum(total_sales), 0)
          FROM top_ticket_stores
UNION ALL SELECT 'bottom_ticket_stores', count(*), sum(abs(avg_ticket)), coalesce(sum(total_sales), 0)
          FROM bottom_ticket_stores
