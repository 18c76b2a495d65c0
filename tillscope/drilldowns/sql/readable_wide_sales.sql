SELECT * RENAME (onpromotion AS items_on_promotion, type AS store_type, cluster AS store_cluster,
                 dcoilwtico AS oil_price, type_right AS event_type)
FROM consolidate_sales
