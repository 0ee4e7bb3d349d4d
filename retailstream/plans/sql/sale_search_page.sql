SELECT row_number() OVER (ORDER BY o.user_id, l.sku_id) AS row_no, o.user_id, l.sku_id, u.gender AS user_gender,
       u.user_level, arg_min(l.sku_name, l.id) AS sku_name, coalesce(sum(l.sku_num), 0)::BIGINT AS sku_num,
       count(DISTINCT o.id) AS order_count, sum(gross)::DOUBLE AS order_amount, count(*) OVER () AS total
FROM $lines l JOIN $orders o ON o.id = l.order_id JOIN $users u ON u.id = o.user_id
WHERE l.sku_id IS NOT NULL AND o.create_time::DATE = '2025-03-18' AND regexp_matches(l.sku_name, '[lL][aA][mM][pP]')
GROUP BY o.user_id, l.sku_id, u.gender, u.user_level
QUALIFY row_no BETWEEN 11 AND 20
