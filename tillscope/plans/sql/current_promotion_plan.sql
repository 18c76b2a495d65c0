SELECT * FROM promotion_plan QUALIFY row_number() OVER (PARTITION BY date, store_nbr, family ORDER BY plan_id DESC) = 1
