WITH active AS (
    SELECT DISTINCT epoch_ms(ts)::DATE AS day, uid AS user_id, true AS is_active
    FROM startup_log WHERE uid IS NOT NULL AND ts IS NOT NULL
), bought AS (
    SELECT DISTINCT create_time::DATE AS day, user_id, true AS is_buyer
    FROM $orders WHERE user_id IS NOT NULL AND create_time IS NOT NULL
)
SELECT strftime(day, '%Y-%m-%d') AS activity_date, count(is_active) AS active_users, count(is_buyer) AS buyers,
       count(*) FILTER (is_active AND is_buyer) AS active_buyers, active_buyers / nullif(active_users, 0) AS conversion
FROM active FULL JOIN bought USING (day, user_id) GROUP BY day
