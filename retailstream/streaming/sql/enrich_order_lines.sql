SELECT l.seq, l.id, l.order_id, l.sku_id, l.order_price::DOUBLE AS order_price, l.sku_num, l.sku_name, l.create_time,
       k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name, k.category3_name
FROM order_detail l JOIN $named_skus k ON k.id = l.sku_id
