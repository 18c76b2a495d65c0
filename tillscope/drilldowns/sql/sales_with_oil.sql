SELECT * FROM clean_sales LEFT JOIN clean_oil USING (date)
