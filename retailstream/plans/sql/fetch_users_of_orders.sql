SELECT u.id, u.user_level, u.birthday, u.gender, count(*) AS batch_rows
FROM $users u JOIN order_info o ON o.user_id = u.id WHERE o.arrived_at::DATE = '2025-03-18' GROUP BY ALL
