SELECT log_date, log_hour, count(*) AS devices, (sum(count(*)) OVER (PARTITION BY log_date))::BIGINT AS dau
FROM (FROM $parsed_startups WHERE usable QUALIFY row_number() OVER (PARTITION BY log_date, mid ORDER BY seq) = 1)
GROUP BY log_date, log_hour
