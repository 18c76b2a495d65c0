SELECT store_nbr,
       avg(sales) FILTER (is_national_holiday) AS avg_holiday,
       avg(sales) FILTER (NOT is_national_holiday) AS avg_normal,
       (avg_holiday - avg_normal) / nullif(avg_normal, 0) * 100 AS pct_change
FROM flagged_wide_sales
GROUP BY store_nbr
