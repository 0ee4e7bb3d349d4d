WITH kept AS $sales
SELECT province_id, (row_number() OVER (PARTITION BY province_id ORDER BY sum(cents) DESC, tm_id))::INTEGER AS place,
       tm_id, sum(cents) / 100 AS amount,
       sum(cents) / nullif(sum(sum(cents)) OVER (PARTITION BY province_id), 0) AS province_share
FROM $allocated WHERE province_id IS NOT NULL AND tm_id IS NOT NULL
GROUP BY province_id, tm_id QUALIFY place <= 3
