WITH numbered AS (SELECT *, row_number() OVER (ORDER BY date) AS i FROM oil_prices),
known AS (SELECT i, dcoilwtico AS price FROM numbered WHERE dcoilwtico IS NOT NULL)
SELECT n.date,
       coalesce(n.dcoilwtico, b.price + (a.price - b.price) * (n.i - b.i) / (a.i - b.i), b.price, a.price) AS dcoilwtico
FROM numbered n
ASOF LEFT JOIN known b ON n.i >= b.i
ASOF LEFT JOIN known a ON n.i <= a.i
