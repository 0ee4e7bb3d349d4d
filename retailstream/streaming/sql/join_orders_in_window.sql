WITH kept AS (
    SELECT l.* EXCLUDE (create_time), $gross AS gross, o.user_id, o.province_id, o.create_time,
           o.original_total_amount, o.final_total_amount
    FROM order_detail l JOIN order_info o
      ON o.id = l.order_id AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 24000000
    QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY l.seq, o.seq) = 1
)
SELECT id AS order_detail_id, order_id, user_id, province_id, create_time, sku_id, order_price::DOUBLE AS sku_price,
       sku_num, original_total_amount::DOUBLE AS original_total_amount,
       final_total_amount::DOUBLE AS final_total_amount, cents / 100 AS final_detail_amount
FROM $allocated
