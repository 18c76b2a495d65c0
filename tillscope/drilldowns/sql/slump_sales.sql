SELECT * FROM clean_sales WHERE year(date) BETWEEN 2015 AND 2016
