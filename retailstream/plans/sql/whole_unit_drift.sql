WITH kept AS (
    SELECT l.*, o.original_total_amount, o.final_total_amount FROM $lines l JOIN $orders o ON o.id = l.order_id
)
SELECT id AS order_detail_id, order_id, cents / 100 AS cent_amount, unit_cents / 100 AS whole_unit_amount,
       (unit_cents - cents)::BIGINT AS drift_cents
FROM $allocated
