SELECT *,
       arg_max(sales, position) OVER earlier AS sales_before,
       max(position) FILTER (sales IS NOT NULL) OVER earlier AS position_before,
       arg_min(sales, position) OVER later AS sales_after,
       min(position) FILTER (sales IS NOT NULL) OVER later AS position_after
FROM numbered_sales
WINDOW earlier AS (PARTITION BY store_nbr, family ORDER BY position),
       later AS (PARTITION BY store_nbr, family ORDER BY position DESC)
