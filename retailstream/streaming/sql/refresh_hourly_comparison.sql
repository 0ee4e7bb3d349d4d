WITH $captured_sales, measured AS (
    SELECT 'dau' AS metric, log_date::DATE AS day, log_hour AS hour_of_day, 100::HUGEINT AS hundredths
    FROM $parsed_startups WHERE usable QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY seq) = 1
    UNION ALL SELECT 'order_amount', create_time::DATE, strftime(create_time, '%H'), cents
              FROM $allocated WHERE create_time IS NOT NULL
    UNION ALL SELECT unnest(['dau', 'order_amount']), NULL, hour_label, NULL FROM $hours
)
SELECT metric, hour_of_day, coalesce(sum(hundredths) FILTER (day = '2025-03-18'), 0) / 100 AS today,
       coalesce(sum(hundredths) FILTER (day = '2025-03-17'), 0) / 100 AS yesterday
FROM measured GROUP BY ALL
