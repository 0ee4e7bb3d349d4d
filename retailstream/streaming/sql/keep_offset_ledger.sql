SELECT 'ods' AS group_id, topic, partition_id, max(seq) + 1 AS partition_offset, count(*) AS messages
FROM cdc_feed GROUP BY topic, partition_id
