SELECT strftime(create_time, '%Y-%m-%d') AS create_date, strftime(create_time, '%H') AS create_hour,
       count(*) FILTER (NOT late) AS order_count,
       coalesce(sum(final_total_amount) FILTER (NOT late), 0)::DOUBLE AS amount,
       count(*) FILTER (late) AS late_orders,
       coalesce(sum(final_total_amount) FILTER (late), 0)::DOUBLE AS late_amount
FROM (SELECT *, arrived_at > date_trunc('hour', create_time) + INTERVAL 4200 SECOND AS late FROM $orders)
WHERE create_time IS NOT NULL GROUP BY ALL
