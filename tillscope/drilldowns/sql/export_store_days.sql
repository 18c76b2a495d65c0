SELECT * FROM store_day_ticket
