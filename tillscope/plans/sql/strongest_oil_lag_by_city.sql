WITH months AS (
    SELECT *, row_number() OVER (PARTITION BY city ORDER BY year, month) AS i
    FROM city_oil_sales_monthly
    WHERE year BETWEEN 2015 AND 2016
),
lags AS (
    SELECT m.city, (m.i - e.i)::INTEGER AS lag_months, corr(m.total_sales, e.avg_oil) AS correlation,
           count(e.avg_oil)::INTEGER AS n_pairs
    FROM months m
    JOIN months e ON e.city IS NOT DISTINCT FROM m.city AND m.i - e.i BETWEEN 0 AND 6
    GROUP BY ALL
)
SELECT * FROM lags
WHERE n_pairs >= 3 AND isfinite(correlation)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY round(abs(correlation), 12) DESC, lag_months) = 1
