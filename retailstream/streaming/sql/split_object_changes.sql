SELECT seq, 'ods_' || source_table AS ods_topic, record_id, record::VARCHAR AS record
FROM $records
WHERE topic = 'db_object' AND shape = 'OBJECT' AND source_table IN $source_tables
  AND change_type <> 'delete' AND (source_table <> 'order_info' OR change_type = 'insert')
