SELECT strftime(o.create_time, '%Y-%m-%d') AS create_date, count(*) AS line_count, count(DISTINCT o.id) AS order_count,
       coalesce(sum(sku_num), 0)::BIGINT AS sku_num, sum(gross)::DOUBLE AS gross_amount,
       coalesce(sum(length(sku_name)), 0)::BIGINT AS name_chars
FROM $lines l JOIN $orders o ON o.id = l.order_id GROUP BY ALL
