WITH applicable AS (
    SELECT s.id, e.locale
    FROM clean_sales s
    LEFT JOIN clean_stores st ON st.store_nbr = s.store_nbr
    JOIN clean_events e ON e.date = s.date
    WHERE e.type <> 'Work Day' AND NOT e.transferred
      AND (e.locale = 'National'
           OR e.locale = 'Regional' AND e.locale_name = st.state
           OR e.locale = 'Local' AND e.locale_name = st.city)
)
SELECT s.id, s.date, s.store_nbr, s.family, s.sales,
       count(a.locale)::INTEGER AS n_events,
       arg_min(a.locale, list_position(['National', 'Regional', 'Local'], a.locale)) AS holiday_scope
FROM clean_sales s
LEFT JOIN applicable a ON a.id = s.id
GROUP BY ALL
