SELECT user_id, is_consumed, NULL::BIGINT AS first_order_id FROM user_status
UNION ALL
SELECT user_id, true, arg_min(id, seq)
FROM order_info ANTI JOIN user_status USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
