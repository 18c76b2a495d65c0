SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type, value AS n_nulls
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM consolidate_sales) ON COLUMNS(*))
JOIN (DESCRIBE SELECT * FROM consolidate_sales) ON column_name = name
