WITH kept AS (
    SELECT l.*, o.original_total_amount, o.final_total_amount FROM $lines l JOIN $orders o ON o.id = l.order_id
)
SELECT id AS order_detail_id, order_id, gross::DOUBLE AS gross, (sum(g) OVER so_far - g) / 100 AS earlier_gross,
       (sum(cents) OVER so_far - cents) / 100 AS earlier_shares, is_last, cents / 100 AS final_detail_amount
FROM $allocated WINDOW so_far AS (PARTITION BY order_id ORDER BY seq)
