WITH kept AS $sales, sums AS (
    SELECT tm_id, sum(cents) AS cents FROM $allocated
    WHERE tm_id IS NOT NULL
      AND time_bucket(INTERVAL 3 SECOND, arrived_at) BETWEEN '2025-03-10 00:00:00' AND '2025-03-18 20:00:00'
    GROUP BY tm_id
)
SELECT (row_number() OVER (ORDER BY cents DESC, tm_id))::INTEGER AS place, tm_id, tm_name AS x, cents / 100 AS y, 1 AS s
FROM sums LEFT JOIN $trademarks USING (tm_id) QUALIFY place <= 10
