SELECT id, date, year, month, store_nbr, family, sales, is_national_holiday, has_promotion
FROM flagged_wide_sales
WHERE year BETWEEN 2015 AND 2016
