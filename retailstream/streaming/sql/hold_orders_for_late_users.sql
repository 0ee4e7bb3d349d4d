SELECT o.id AS order_id, o.user_id,
       CASE WHEN u.seq IS NULL THEN 'expired' WHEN u.arrived_at <= o.arrived_at THEN 'at_once'
            ELSE 'after_wait' END AS outcome,
       if(u.seq IS NULL, NULL, greatest(o.arrived_at, u.arrived_at)) AS released_at, u.seq AS user_seq, u.user_level
FROM $orders o LEFT JOIN user_info u ON u.id = o.user_id AND u.arrived_at <= o.arrived_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (
    PARTITION BY o.id ORDER BY u.arrived_at > o.arrived_at, if(u.arrived_at <= o.arrived_at, -u.seq, u.seq)
) = 1
