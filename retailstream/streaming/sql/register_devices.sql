SELECT mid, min(log_date) AS first_date, max(log_date) AS last_date, first(ch ORDER BY ts, seq) AS first_channel,
       min(log_date) <> arg_min(log_date, seq) AS corrected
FROM $startups GROUP BY mid
