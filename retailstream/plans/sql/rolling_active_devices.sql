SELECT d.log_date, count(DISTINCT s.mid) FILTER (s.day = d.day) AS dau,
       count(DISTINCT s.mid) FILTER (s.day > d.day - 7) AS active_7d, count(DISTINCT s.mid) AS active_28d,
       dau / active_28d AS stickiness
FROM (SELECT DISTINCT log_date, day FROM $startups) d JOIN $startups s ON s.day BETWEEN d.day - 27 AND d.day
GROUP BY d.log_date
