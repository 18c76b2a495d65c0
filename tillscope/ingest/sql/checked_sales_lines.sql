SELECT * EXCLUDE (header) FROM named_sales_lines WHERE header = 'id,date,store_nbr,family,sales,onpromotion'
