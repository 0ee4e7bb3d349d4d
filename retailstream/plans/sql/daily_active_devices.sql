SELECT log_date, count(DISTINCT mid) AS dau, count(DISTINCT uid) AS signed_in_users, count(DISTINCT seq) AS startups
FROM $startups GROUP BY log_date
