SELECT l.id AS order_detail_id, l.sku_id,
       CASE WHEN v.id IS NOT NULL THEN 'matched' WHEN k.id IS NOT NULL THEN 'sku_late' ELSE 'sku_unknown' END AS status,
       v.seq AS sku_seq, v.price::DOUBLE AS list_price, v.tm_id, v.category3_id,
       v.id IS NOT NULL AND v.tm_id IS DISTINCT FROM k.tm_id AS trademark_changed
FROM $lines l LEFT JOIN sku_info v ON v.id = l.sku_id AND v.arrived_at <= l.arrived_at
LEFT JOIN $skus k ON k.id = l.sku_id
QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY v.seq DESC) = 1
