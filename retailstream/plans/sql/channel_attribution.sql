WITH credited AS (
    SELECT s.seq IS NOT NULL AS attributed, s.ch, s.start_info.entry AS entry, o.final_total_amount
    FROM $orders o LEFT JOIN startup_log s
      ON s.uid = o.user_id AND epoch_ms(s.ts) BETWEEN o.create_time - INTERVAL 24 HOUR AND o.create_time
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC, s.seq DESC) = 1
)
SELECT attributed, ch, entry, count(*) AS order_count, coalesce(sum(final_total_amount), 0)::DOUBLE AS amount
FROM credited GROUP BY ALL
