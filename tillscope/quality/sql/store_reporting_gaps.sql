WITH gaps AS (
    SELECT store_nbr, lag(date) OVER (PARTITION BY store_nbr ORDER BY date) + 1 AS gap_start, date - 1 AS gap_end
    FROM store_day_sales
    QUALIFY gap_start <= gap_end
)
SELECT g.*, (gap_end - gap_start + 1)::INTEGER AS n_days, count(d.date)::INTEGER AS n_trading_days
FROM gaps g
LEFT JOIN (SELECT DISTINCT date FROM daily_sales) d ON d.date BETWEEN gap_start AND gap_end
GROUP BY ALL
