SELECT date + day_offset AS date, day_offset
FROM (SELECT date, unnest([-3, -2, -1, 1, 2, 3]) AS day_offset FROM national_holiday_dates)
