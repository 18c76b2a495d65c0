WITH RECURSIVE passes AS (
    SELECT 0 AS pass, store_nbr, family, count(*) AS n_values, list(sales) AS kept
    FROM clean_sales
    WHERE sales IS NOT NULL
    GROUP BY store_nbr, family
    UNION ALL
    SELECT pass + 1, store_nbr, family, n_values,
           if(spread > 0, [v FOR v IN kept IF abs(v - mean) <= 3 * spread * (1 + 1e-12)], kept)
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes WHERE pass < 5)
)
SELECT store_nbr, family, n_values, len(kept) AS n_kept, list_avg(kept) AS baseline FROM passes WHERE pass = 5
