SELECT id, order_id, sku_id, order_price::DOUBLE AS order_price, sku_num, sku_name, written AS create_time,
       '{' || concat_ws(
           ',', '"id":' || id, '"order_id":' || order_id, '"sku_id":' || sku_id, '"order_price":' || order_price,
           '"sku_num":' || sku_num, '"sku_name":' || if(sku_name IS NULL, NULL, to_json(sku_name)::VARCHAR),
           '"create_time":"' || written || '"'
       ) || '}' AS message
FROM (SELECT *, strftime(create_time, '%Y-%m-%d %H:%M:%S') AS written FROM $lines)
