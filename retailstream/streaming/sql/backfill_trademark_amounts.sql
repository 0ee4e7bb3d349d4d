WITH kept AS $sales
SELECT time_bucket(INTERVAL 3 SECOND, a.arrived_at) AS stat_time, a.tm_id, t.tm_name, sum(cents) / 100 AS amount
FROM $allocated a LEFT JOIN $trademarks t ON t.tm_id = a.tm_id
GROUP BY ALL
