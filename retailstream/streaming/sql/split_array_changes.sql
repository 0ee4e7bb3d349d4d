SELECT seq, element_no, 'ods_' || source_table AS ods_topic, record_id, record::VARCHAR AS record
FROM $forwarded WHERE topic = 'db_array' AND shape = 'ARRAY'
