SELECT 'sku_info' AS dim_table, id, seq, sku_name AS label, spu_name, category3_name, tm_name FROM $named_skus
UNION ALL SELECT 'user_info', id, seq, user_level, NULL, NULL, NULL FROM $users
UNION ALL SELECT 'spu_info', id, seq, spu_name, NULL, NULL, NULL FROM $spus
UNION ALL SELECT 'base_category3', id, seq, name, NULL, NULL, NULL FROM $categories
UNION ALL SELECT 'base_province', id, seq, name, NULL, NULL, NULL FROM $provinces
UNION ALL SELECT 'base_trademark', tm_id, seq, tm_name, NULL, NULL, NULL FROM $trademarks
