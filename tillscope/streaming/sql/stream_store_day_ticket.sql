SELECT * EXCLUDE (n_records) FROM store_day_ticket SEMI JOIN store_transactions USING (store_nbr, date)
