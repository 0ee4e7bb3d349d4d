WITH flagged AS (
    SELECT *, user_id NOT IN (SELECT user_id FROM user_status)
              AND row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1 AS is_first_order
    FROM $orders WHERE user_id IS NOT NULL AND create_time IS NOT NULL
)
SELECT strftime(create_time, '%Y-%m-%d') AS create_date, province_id, is_first_order, count(*) AS order_count,
       coalesce(sum(final_total_amount), 0)::DOUBLE AS amount,
       coalesce(sum(benefit_reduce_amount), 0)::DOUBLE AS discount, amount / order_count AS mean_amount
FROM flagged GROUP BY create_date, province_id, is_first_order
