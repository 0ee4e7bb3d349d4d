WITH $captured_sales, devices AS (
    SELECT min(log_date) AS first_date FROM $parsed_startups WHERE usable
    GROUP BY mid HAVING bool_or(log_date = '2025-03-18')
), paid AS (
    SELECT DISTINCT order_id, final_total_amount FROM kept
    WHERE length(written_time) >= 13 AND starts_with(written_time, '2025-03-18')
)
SELECT 'totals' AS panel, 'dau' AS id, NULL::VARCHAR AS name, count(*)::DOUBLE AS value FROM devices
UNION ALL SELECT 'totals', 'new_mid', NULL, count(*) FROM devices WHERE first_date = '2025-03-18'
UNION ALL SELECT 'totals', 'order_amount', NULL, coalesce(sum(final_total_amount), 0) FROM paid
UNION ALL SELECT 'map', p.id::VARCHAR, p.name, coalesce(sum(k.sku_num), 0)
          FROM lasts p LEFT JOIN kept k ON k.province_id = p.id WHERE p.source_table = 'base_province' GROUP BY ALL
