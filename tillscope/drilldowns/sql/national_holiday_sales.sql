SELECT * EXCLUDE (is_national_holiday) FROM sales_with_holiday_flag WHERE is_national_holiday
