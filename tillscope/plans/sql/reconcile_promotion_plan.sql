SELECT s.* EXCLUDE (feed_id, received_at), p.plan_id, p.onpromotion AS onpromotion_right,
       CASE WHEN s.onpromotion IS NULL OR p.onpromotion IS NULL THEN 'unknown'
            WHEN (s.onpromotion > 0) = (p.onpromotion > 0) THEN 'as_planned'
            WHEN p.onpromotion > 0 THEN 'dropped'
            ELSE 'unplanned' END AS status
FROM newest_deliveries s
LEFT JOIN current_promotion_plan p ON p.date = s.date AND p.store_nbr = s.store_nbr AND p.family = s.family
