SELECT *, onpromotion > 0 AS has_promotion FROM clean_sales
