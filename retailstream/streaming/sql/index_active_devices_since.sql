SELECT log_date, log_hour, count(*) AS devices
FROM (
    FROM $startups WHERE arrived_at >= TIMESTAMP '2025-03-18 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY seq) = 1
)
GROUP BY ALL
