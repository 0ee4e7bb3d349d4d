WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) > 1800000 AS after_silence
    FROM (SELECT DISTINCT seq, mid, ts FROM $startups)
)
SELECT mid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS startups
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY mid ORDER BY ts, seq) AS visit FROM gaps)
GROUP BY mid, visit
