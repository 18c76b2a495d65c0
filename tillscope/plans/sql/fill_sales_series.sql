SELECT id, date, store_nbr, family, sales, sales_before AS filled_forward, sales_after AS filled_backward
FROM nearest_known_sales
