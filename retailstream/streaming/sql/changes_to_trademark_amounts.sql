WITH $captured_sales
SELECT a.tm_id, t.tm_name, count(*) AS line_count, sum(cents) / 100 AS amount
FROM $allocated a LEFT JOIN lasts t ON t.source_table = 'base_trademark' AND t.id = a.tm_id
GROUP BY ALL
