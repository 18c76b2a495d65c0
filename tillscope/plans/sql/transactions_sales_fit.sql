SELECT count(*) AS n_stores,
       nullif(corr(total_sales, total_transactions), 'NaN'::DOUBLE) AS correlation,
       nullif(regr_slope(total_sales, total_transactions), 'NaN'::DOUBLE) AS slope,
       nullif(regr_intercept(total_sales, total_transactions), 'NaN'::DOUBLE) AS intercept
FROM store_ticket
