SELECT 'dau' AS id, '新增日活' AS name, count(DISTINCT mid)::DOUBLE AS value FROM $startups WHERE log_date = '2025-03-18'
UNION ALL
SELECT 'new_mid', '新增设备', count(*) FROM (SELECT mid FROM $startups GROUP BY mid HAVING min(day) = '2025-03-18')
UNION ALL
SELECT 'order_amount', '新增交易额', coalesce(sum(final_total_amount), 0)::DOUBLE
FROM $orders_with_lines WHERE create_time::DATE = '2025-03-18'
