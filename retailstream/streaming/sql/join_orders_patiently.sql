WITH kept AS (
    SELECT l.*, $gross AS gross, o.user_id, o.arrived_at AS header_at, o.original_total_amount, o.final_total_amount
    FROM order_detail l JOIN order_info o
      ON o.id = l.order_id AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 600000000
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq, o.seq) = 1
)
SELECT id AS order_detail_id, order_id, user_id, sku_id, greatest(arrived_at, header_at) AS joined_at,
       arrived_at < header_at AS line_waited, cents / 100 AS final_detail_amount
FROM $allocated
