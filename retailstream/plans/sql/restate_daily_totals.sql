SELECT strftime(create_time, '%Y-%m-%d') AS create_date, count(*) AS order_count,
       count(*) FILTER (arrived_at::DATE > create_time::DATE) AS late_orders,
       coalesce(sum(final_total_amount) FILTER (arrived_at::DATE <= create_time::DATE), 0)::DOUBLE AS amount_at_close,
       coalesce(sum(final_total_amount), 0)::DOUBLE AS final_amount
FROM $orders WHERE create_time IS NOT NULL GROUP BY ALL
