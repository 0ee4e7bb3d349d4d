SELECT id AS order_id, user_id, create_time,
       user_id IS NOT NULL AND create_time IS NOT NULL AND user_id NOT IN (SELECT user_id FROM user_status)
           AND row_number() OVER (PARTITION BY user_id ORDER BY create_time NULLS LAST, id) = 1 AS is_first_order
FROM $orders
