WITH sorted AS (SELECT family, list(sales ORDER BY sales) AS v FROM clean_sales WHERE sales IS NOT NULL GROUP BY 1),
quartiles AS (SELECT family, v[(len(v) + 3) // 4] AS q1, v[(3 * len(v) + 3) // 4] AS q3 FROM sorted)
SELECT s.id, s.date, s.store_nbr, s.family, s.sales, q1, q3
FROM clean_sales s
JOIN quartiles q ON q.family IS NOT DISTINCT FROM s.family
WHERE s.sales > q3 + 3 * (q3 - q1) OR s.sales < q1 - 3 * (q3 - q1)
