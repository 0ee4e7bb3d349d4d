SELECT log_date, count(DISTINCT mid) FILTER (day = first_day) AS new_devices,
       count(DISTINCT mid) FILTER (day > first_day) AS returning_devices,
       (sum(count(DISTINCT mid) FILTER (day = first_day)) OVER (ORDER BY day))::BIGINT AS devices_to_date
FROM (SELECT *, min(day) OVER (PARTITION BY mid) AS first_day FROM $startups) GROUP BY log_date, day
