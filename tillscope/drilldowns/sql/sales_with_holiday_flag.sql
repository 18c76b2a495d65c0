SELECT *, coalesce(locale = 'National' AND type_right <> 'Work Day' AND NOT transferred, false) AS is_national_holiday
FROM sales_with_events
