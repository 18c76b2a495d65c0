SELECT DISTINCT * FROM holiday_events
