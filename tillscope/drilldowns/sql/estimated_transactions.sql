WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY store_nbr ORDER BY date) AS i FROM clean_transactions),
known AS (SELECT store_nbr, i, transactions::DOUBLE AS n FROM numbered WHERE transactions IS NOT NULL)
SELECT t.date, t.store_nbr, t.transactions,
       coalesce(t.transactions, b.n + (a.n - b.n) * (t.i - b.i) / (a.i - b.i)) AS interpolated,
       coalesce(interpolated, b.n, a.n) AS imputed
FROM numbered t
ASOF LEFT JOIN known b ON b.store_nbr = t.store_nbr AND t.i >= b.i
ASOF LEFT JOIN known a ON a.store_nbr = t.store_nbr AND t.i <= a.i
