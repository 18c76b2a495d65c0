WITH totals AS (
    SELECT store_nbr, year(date)::INTEGER AS year, month(date)::INTEGER AS month, coalesce(sum(sales), 0) AS total_sales
    FROM clean_sales
    GROUP BY ALL
),
around AS (
    SELECT t.*, o.total_sales AS other_sales, abs((o.year - t.year) * 12 + o.month - t.month) AS months_away
    FROM totals t
    JOIN totals o USING (store_nbr)
    WHERE months_away <= 6
),
trends AS (
    SELECT store_nbr, year, month, total_sales,
           CASE WHEN count(*) = 13 THEN sum(other_sales * if(months_away = 6, 0.5, 1)) / 12 END AS trend
    FROM around
    GROUP BY ALL
)
SELECT *, avg(total_sales / nullif(trend, 0)) OVER (PARTITION BY store_nbr, month) AS seasonal_index FROM trends
