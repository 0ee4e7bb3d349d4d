SELECT topic, source_table, member.key AS field_name, count(*) AS records,
       count(*) FILTER (member.type = 'NULL') AS as_null, count(*) FILTER (member.type = 'VARCHAR') AS as_string,
       count(*) FILTER (member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS as_number,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM $records r, LATERAL json_each(r.record) member GROUP BY ALL
