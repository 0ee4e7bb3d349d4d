WITH kept AS (
    SELECT l.seq, l.gross, l.id AS order_detail_id, l.order_id, l.sku_id, l.order_price, l.sku_num, l.sku_name,
           o.* EXCLUDE (seq, arrived_at, id), k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name,
           k.category3_name, p.name AS province_name, p.area_code, p.iso_code, u.birthday, u.gender
    FROM $lines l JOIN $orders o ON o.id = l.order_id JOIN $named_skus k ON k.id = l.sku_id
    JOIN $provinces p ON p.id = o.province_id JOIN $users u ON u.id = o.user_id
    WHERE o.create_time IS NOT NULL
)
SELECT order_detail_id, order_id, province_id, order_status, user_id, final_total_amount::DOUBLE AS final_total_amount,
       benefit_reduce_amount::DOUBLE AS benefit_reduce_amount, original_total_amount::DOUBLE AS original_total_amount,
       feight_fee::DOUBLE AS feight_fee, expire_time, create_time,
       coalesce(operate_time, TIMESTAMP '1970-01-01') AS operate_time,
       strftime(create_time, '%Y-%m-%d') AS create_date, strftime(create_time, '%H') AS create_hour,
       user_id NOT IN (SELECT user_id FROM user_status)
           AND rank() OVER (PARTITION BY user_id ORDER BY create_time, order_id) = 1 AS is_first_order,
       province_name, area_code AS province_area_code, iso_code AS province_iso_code, $age_group AS user_age_group,
       $gender_name AS user_gender, sku_id, order_price::DOUBLE AS sku_price, sku_num, sku_name, spu_id, tm_id,
       category3_id, spu_name, tm_name, category3_name, cents / 100 AS final_detail_amount
FROM $allocated
