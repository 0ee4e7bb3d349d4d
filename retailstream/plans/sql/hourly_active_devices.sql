WITH counted AS (
    SELECT log_date, log_hour, 1 AS devices FROM $first_startups
    UNION ALL
    SELECT log_date, lpad(unnest(range(24))::VARCHAR, 2, '0'), 0 FROM (SELECT DISTINCT log_date FROM $startups)
)
SELECT log_date, log_hour, sum(devices)::BIGINT AS devices,
       (sum(sum(devices)) OVER (PARTITION BY log_date ORDER BY log_hour))::BIGINT AS devices_so_far
FROM counted GROUP BY log_date, log_hour
