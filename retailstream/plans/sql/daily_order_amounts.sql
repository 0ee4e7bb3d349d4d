SELECT strftime(create_time, '%Y-%m-%d') AS create_date, count(*) AS order_count, sum(line_count)::BIGINT AS line_count,
       coalesce(sum(final_total_amount), 0)::DOUBLE AS order_amount,
       coalesce(sum(final_total_amount * line_count), 0)::DOUBLE AS per_line_amount
FROM $orders_with_lines WHERE create_time IS NOT NULL GROUP BY ALL
