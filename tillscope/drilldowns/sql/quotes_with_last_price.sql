SELECT *, last_value(dcoilwtico IGNORE NULLS) OVER (ORDER BY quoted_at, quote_id) AS last_price
FROM (SELECT DISTINCT * FROM oil_quotes)
