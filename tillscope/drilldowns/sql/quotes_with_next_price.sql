SELECT *, last_value(dcoilwtico IGNORE NULLS) OVER (ORDER BY quoted_at DESC, quote_id DESC) AS next_price
FROM (SELECT DISTINCT * FROM oil_quotes)
