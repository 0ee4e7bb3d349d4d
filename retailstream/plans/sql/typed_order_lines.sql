WITH typed AS (
    SELECT seq, element_no,
           try_cast(regexp_extract(record ->> '/id', $whole) AS BIGINT) AS id,
           try_cast(regexp_extract(record ->> '/order_id', $whole) AS BIGINT) AS order_id,
           try_cast(regexp_extract(record ->> '/sku_id', $whole) AS BIGINT) AS sku_id,
           try_cast(regexp_extract(record ->> '/sku_num', $whole) AS BIGINT) AS sku_num,
           nullif(regexp_extract(record ->> '/order_price', $decimal), '') AS price,
           record ->> '/sku_name' AS sku_name
    FROM $forwarded WHERE source_table = 'order_detail'
)
SELECT seq, element_no, id, order_id, sku_id, sku_num, price::DOUBLE AS order_price, sku_name,
       try_cast(round(price::DECIMAL(30, 10) * sku_num * 100) AS BIGINT) AS gross_cents,
       id IS NOT NULL AND order_id IS NOT NULL AND sku_id IS NOT NULL AND sku_num IS NOT NULL
           AND price IS NOT NULL AS valid
FROM typed
