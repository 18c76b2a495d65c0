SELECT * FROM consolidate_sales
