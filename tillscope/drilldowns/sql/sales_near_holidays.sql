SELECT * FROM clean_sales JOIN days_near_holidays USING (date)
