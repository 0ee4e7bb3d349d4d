WITH changes AS (
    SELECT *, try_cast(regexp_extract(record_id, $whole) AS BIGINT) AS id, lower(change_type) AS last_type
    FROM $records WHERE source_table IN $source_tables
)
SELECT source_table, id, seq, last_type, record::VARCHAR AS record
FROM changes WHERE id IS NOT NULL AND last_type IN ('insert', 'bootstrap-insert', 'update', 'delete')
QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC, element_no DESC) = 1
    AND last_type <> 'delete'
