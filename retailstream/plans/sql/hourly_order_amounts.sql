WITH dated AS (
    SELECT strftime(create_time, '%Y-%m-%d') AS create_date, strftime(create_time, '%H') AS create_hour,
           final_total_amount AS paid, line_count
    FROM $orders_with_lines WHERE create_time IS NOT NULL
), filled AS (
    FROM dated
    UNION ALL
    SELECT create_date, lpad(unnest(range(24))::VARCHAR, 2, '0'), 0, 0 FROM (SELECT DISTINCT create_date FROM dated)
)
SELECT create_date, create_hour, sum(paid)::DOUBLE AS order_amount, sum(paid * line_count)::DOUBLE AS per_line_amount,
       (sum(sum(paid)) OVER (PARTITION BY create_date ORDER BY create_hour))::DOUBLE AS amount_so_far
FROM filled GROUP BY create_date, create_hour
