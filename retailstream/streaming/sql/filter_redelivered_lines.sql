WITH gaps AS (
    SELECT *, arrived_at > lag(arrived_at) OVER in_order + INTERVAL 60 SECOND AS after_silence
    FROM order_detail WHERE order_id IS NOT NULL WINDOW in_order AS (PARTITION BY order_id ORDER BY arrived_at, seq)
), spells AS (
    SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY order_id ORDER BY arrived_at, seq) AS spell FROM gaps
)
SELECT seq, id, order_id, arrived_at, sku_num
FROM spells QUALIFY row_number() OVER (PARTITION BY order_id, spell, id ORDER BY arrived_at, seq) = 1
