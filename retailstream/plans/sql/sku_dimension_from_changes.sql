WITH latest AS MATERIALIZED (
    SELECT *, try_cast(regexp_extract(record_id, $whole) AS BIGINT) AS id FROM $forwarded WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source_table, id ORDER BY seq DESC, element_no DESC) = 1
), skus AS (
    SELECT id, try_cast(regexp_extract(record ->> '/spu_id', $whole) AS BIGINT) AS spu_id,
           try_cast(regexp_extract(record ->> '/price', $decimal) AS DOUBLE) AS price,
           record ->> '/sku_name' AS sku_name,
           try_cast(regexp_extract(record ->> '/tm_id', $whole) AS BIGINT) AS tm_id,
           try_cast(regexp_extract(record ->> '/category3_id', $whole) AS BIGINT) AS category3_id
    FROM latest WHERE source_table = 'sku_info'
), names AS (
    SELECT k.id, p.record ->> '/spu_name' AS spu_name, c.record ->> '/name' AS category3_name,
           t.record ->> '/tm_name' AS tm_name
    FROM skus k
    JOIN latest p ON p.source_table = 'spu_info' AND p.id = k.spu_id
    JOIN latest c ON c.source_table = 'base_category3' AND c.id = k.category3_id
    JOIN latest t ON t.source_table = 'base_trademark' AND t.id = k.tm_id
)
FROM skus LEFT JOIN names USING (id)
