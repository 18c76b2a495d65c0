SELECT * EXCLUDE (header, good) FROM named_sales_lines WHERE good
