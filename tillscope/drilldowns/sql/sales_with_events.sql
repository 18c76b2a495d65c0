SELECT * RENAME (type AS type_right) FROM clean_sales LEFT JOIN clean_events USING (date)
