SELECT time_bucket(INTERVAL 3 SECOND, arrived_at) - to_seconds(3 * steps_back) AS window_start, count(*) AS messages,
       count(DISTINCT id) AS order_count, count(DISTINCT user_id) AS buyers,
       max(final_total_amount)::DOUBLE AS largest_amount
FROM (SELECT *, unnest(range(8)) AS steps_back FROM order_info) GROUP BY ALL
