SELECT user_id, first(id ORDER BY slice, create_time, id) AS flagged_order_id,
       first(create_time ORDER BY slice, create_time, id) AS flagged_create_time,
       first(id ORDER BY create_time, id) AS true_order_id, min(create_time) AS true_create_time
FROM (SELECT *, time_bucket(INTERVAL 3 SECOND, arrived_at) AS slice FROM $orders) ANTI JOIN user_status USING (user_id)
WHERE user_id IS NOT NULL AND create_time IS NOT NULL
GROUP BY user_id HAVING flagged_order_id <> true_order_id
