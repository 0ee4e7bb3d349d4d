WITH per_buyer AS (
    SELECT tm_id, user_id, count(DISTINCT order_id) AS order_count
    FROM $sales WHERE tm_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT tm_id, tm_name, count(*) AS buyers, count(*) FILTER (order_count >= 2) AS repeat_buyers,
       repeat_buyers / buyers AS repurchase_rate
FROM per_buyer LEFT JOIN $trademarks USING (tm_id) GROUP BY tm_id, tm_name
