WITH promoted AS (SELECT DISTINCT store_nbr, family, date FROM clean_sales WHERE onpromotion > 0),
marked AS (
    SELECT *, lag(date) OVER (PARTITION BY store_nbr, family ORDER BY date) IS DISTINCT FROM date - 1 AS starts
    FROM promoted
),
spells AS (
    SELECT store_nbr, family, start_date, max(date) AS end_date, count(*)::INTEGER AS n_days
    FROM (SELECT *, max(date) FILTER (starts) OVER (PARTITION BY store_nbr, family ORDER BY date) AS start_date
          FROM marked)
    GROUP BY ALL
)
SELECT p.*,
       avg(s.sales) FILTER (s.date >= p.start_date) AS avg_during,
       avg(s.sales) FILTER (s.date < p.start_date) AS avg_before
FROM spells p
JOIN clean_sales s ON s.store_nbr = p.store_nbr AND s.family IS NOT DISTINCT FROM p.family
                  AND s.date BETWEEN p.start_date - 7 AND p.end_date
GROUP BY ALL
