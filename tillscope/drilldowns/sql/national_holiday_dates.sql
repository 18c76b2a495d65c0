SELECT DISTINCT date FROM national_holiday_sales
