WITH before AS (
    SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month,
           count(*) AS n_records,
           coalesce(sum(sales), 0) AS sales_before,
           count(*) FILTER (store_nbr NOT IN (SELECT store_nbr FROM stores)) AS n_no_store,
           count(*) FILTER (NOT EXISTS (
               SELECT 1 FROM store_transactions t WHERE t.store_nbr = s.store_nbr AND t.date = s.date
           )) AS n_no_transactions,
           count(*) FILTER (date NOT IN (SELECT date FROM oil_prices)) AS n_no_oil
    FROM clean_sales s
    GROUP BY 1, 2
),
after AS (
    SELECT year, month, count(*) AS n_wide_rows, coalesce(sum(sales), 0) AS sales_after
    FROM flagged_wide_sales
    GROUP BY year, month
)
SELECT year, month, n_records, n_wide_rows, sales_before, sales_after, n_no_store, n_no_transactions, n_no_oil
FROM before
JOIN after USING (year, month)
