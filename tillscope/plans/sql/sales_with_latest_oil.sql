SELECT s.id, s.date, s.store_nbr, s.family, s.sales, o.date AS oil_date, o.dcoilwtico
FROM clean_sales s
ASOF LEFT JOIN (SELECT * FROM oil_prices WHERE dcoilwtico IS NOT NULL) o ON s.date >= o.date
