SELECT * EXCLUDE (position), lag(sales, 1) OVER series AS lag_1, lag(sales, 7) OVER series AS lag_7
FROM numbered_sales
WINDOW series AS (PARTITION BY store_nbr, family ORDER BY position)
