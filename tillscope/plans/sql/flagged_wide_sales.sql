SELECT *,
       year(date)::INTEGER AS year,
       month(date)::INTEGER AS month,
       coalesce(locale = 'National' AND type_right <> 'Work Day' AND NOT transferred, false) AS is_national_holiday,
       onpromotion > 0 AS has_promotion
FROM consolidate_sales
