WITH pairs AS (
    SELECT o.id AS header_id, l.id AS line_id
    FROM order_info o JOIN order_detail l
      ON o.id = l.order_id AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 600000000
)
SELECT 'header' AS side, id, id AS order_id, arrived_at,
       CASE WHEN id IN (SELECT order_id FROM order_detail) THEN 'too_far_apart' ELSE 'no_partner' END AS reason
FROM $orders WHERE id NOT IN (SELECT header_id FROM pairs)
UNION ALL
SELECT 'line', id, order_id, arrived_at,
       CASE WHEN order_id IN (SELECT id FROM order_info) THEN 'too_far_apart' ELSE 'no_partner' END
FROM $lines WHERE id NOT IN (SELECT line_id FROM pairs)
