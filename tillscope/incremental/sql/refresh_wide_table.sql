SELECT s.* EXCLUDE (feed_id), st.city, st.state, st.type, st.cluster, t.transactions, o.dcoilwtico,
       e.type AS type_right, e.locale, e.locale_name, e.description, e.transferred
FROM upsert_sales_feed s
LEFT JOIN clean_stores st ON st.store_nbr = s.store_nbr
LEFT JOIN clean_transactions t ON t.store_nbr = s.store_nbr AND t.date = s.date
LEFT JOIN clean_oil o ON o.date = s.date
LEFT JOIN clean_events e ON e.date = s.date
