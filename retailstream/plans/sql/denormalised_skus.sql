SELECT k.id, k.spu_id, k.price::DOUBLE AS price, k.sku_name, k.tm_id, k.category3_id, k.create_time,
       c.name AS category3_name, p.spu_name, t.tm_name
FROM $skus k JOIN $spus p ON p.id = k.spu_id JOIN $categories c ON c.id = k.category3_id
JOIN $trademarks t ON t.tm_id = k.tm_id
