SELECT p.id AS province_id, p.name AS province_name, p.iso_code, count(o.id) AS order_count,
       coalesce(sum(o.sku_num), 0)::BIGINT AS sku_num, coalesce(sum(o.final_total_amount), 0)::DOUBLE AS amount
FROM $provinces p LEFT JOIN $orders_with_lines o ON o.province_id = p.id GROUP BY ALL
