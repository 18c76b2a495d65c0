SELECT * EXCLUDE (good) FROM checked_sales_lines WHERE good
