SELECT id, date, store_nbr, family, sales,
       coalesce(sales, sales_before
                + (sales_after - sales_before) * (position - position_before) / (position_after - position_before))
           AS interpolated,
       coalesce(interpolated, sales_before, sales_after) AS imputed
FROM nearest_known_sales
