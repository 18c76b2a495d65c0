SELECT family, is_national_holiday,
       avg(sales) FILTER (has_promotion) AS avg_promo,
       avg(sales) FILTER (NOT has_promotion) AS avg_no_promo,
       (avg_promo - avg_no_promo) / nullif(avg_no_promo, 0) * 100 AS pct_change
FROM flagged_wide_sales
GROUP BY family, is_national_holiday
