SELECT o.id, o.user_id, o.province_id, o.final_total_amount::DOUBLE AS final_total_amount,
       strftime(o.create_time, '%Y-%m-%d') AS create_date, strftime(o.create_time, '%H') AS create_hour,
       o.user_id NOT IN (SELECT user_id FROM user_status) AND row_number() OVER (
           PARTITION BY o.user_id ORDER BY time_bucket(INTERVAL 3 SECOND, o.arrived_at), o.create_time, o.id
       ) = 1 AS is_first_order,
       p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
       $age_group AS user_age_group, $gender_name AS user_gender
FROM $orders o JOIN $provinces p ON p.id = o.province_id JOIN $users u ON u.id = o.user_id
WHERE o.create_time IS NOT NULL
