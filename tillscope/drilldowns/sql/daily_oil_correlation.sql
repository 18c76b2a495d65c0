SELECT nullif(corr(total_sales, dcoilwtico), 'NaN'::DOUBLE) AS correlation
FROM (SELECT date, coalesce(sum(sales), 0) AS total_sales FROM clean_sales GROUP BY date) JOIN clean_oil USING (date)
