SELECT id,
       if(o.id IS NULL, 'inserted', 'updated') AS change,
       CASE WHEN o.id IS NOT NULL THEN concat_ws(',',
           CASE WHEN n.date <> o.date THEN 'date' END,
           CASE WHEN n.store_nbr <> o.store_nbr THEN 'store_nbr' END,
           CASE WHEN n.family IS DISTINCT FROM o.family THEN 'family' END,
           CASE WHEN n.sales IS DISTINCT FROM o.sales THEN 'sales' END,
           CASE WHEN n.onpromotion IS DISTINCT FROM o.onpromotion THEN 'onpromotion' END
       ) END AS changed_columns,
       o.date AS old_date, n.date AS new_date, o.sales AS old_sales, n.sales AS new_sales
FROM newest_deliveries n
LEFT JOIN clean_sales o USING (id)
WHERE changed_columns IS DISTINCT FROM ''
