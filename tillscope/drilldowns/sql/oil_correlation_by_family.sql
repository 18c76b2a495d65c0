SELECT family, nullif(corr(total_sales, avg_oil), 'NaN'::DOUBLE) AS correlation
FROM (SELECT family, year, month, coalesce(sum(sales), 0) AS total_sales, avg(dcoilwtico) AS avg_oil
      FROM flagged_wide_sales GROUP BY ALL)
GROUP BY family
