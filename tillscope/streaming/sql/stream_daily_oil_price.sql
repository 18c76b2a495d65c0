SELECT quoted_at::DATE AS date,
       count(*) AS n_quotes,
       count(*) - count(dcoilwtico) AS n_missing,
       last(dcoilwtico ORDER BY quoted_at, quote_id) FILTER (dcoilwtico IS NOT NULL) AS close_price,
       avg(dcoilwtico) AS avg_price
FROM (SELECT DISTINCT * FROM oil_quotes)
GROUP BY 1
