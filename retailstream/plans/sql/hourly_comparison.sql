WITH measured AS (
    SELECT 'dau' AS metric, day, log_hour AS hour_of_day, 1::DECIMAL(16, 2) AS amount FROM $first_startups
    UNION ALL SELECT 'order_amount', create_time::DATE, strftime(create_time, '%H'), final_total_amount
              FROM $orders_with_lines WHERE create_time IS NOT NULL
    UNION ALL SELECT unnest(['dau', 'order_amount']), NULL, hour_label, NULL FROM $hours
)
SELECT metric, hour_of_day, coalesce(sum(amount) FILTER (day = '2025-03-18'), 0)::DOUBLE AS today,
       coalesce(sum(amount) FILTER (day = '2025-03-17'), 0)::DOUBLE AS yesterday
FROM measured GROUP BY ALL
