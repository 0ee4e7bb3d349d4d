WITH typed AS (
    SELECT seq, element_no,
           try_cast(regexp_extract(record ->> '/id', $whole) AS BIGINT) AS id,
           try_cast(regexp_extract(record ->> '/user_id', $whole) AS BIGINT) AS user_id,
           try_cast(regexp_extract(record ->> '/province_id', $whole) AS BIGINT) AS province_id,
           record ->> '/order_status' AS order_status,
           try_cast(regexp_extract(record ->> '/final_total_amount', $decimal) AS DOUBLE) AS final_total_amount,
           try_cast(regexp_extract(record ->> '/benefit_reduce_amount', $decimal) AS DOUBLE) AS benefit_reduce_amount,
           try_cast(regexp_extract(record ->> '/original_total_amount', $decimal) AS DOUBLE) AS original_total_amount,
           try_cast(regexp_extract(record ->> '/feight_fee', $decimal) AS DOUBLE) AS feight_fee,
           record ->> '/create_time' AS create_time
    FROM $forwarded WHERE source_table = 'order_info'
)
SELECT *, if(length(create_time) >= 13, substr(create_time, 1, 10), NULL) AS create_date,
       if(length(create_time) >= 13, substr(create_time, 12, 2), NULL) AS create_hour,
       id IS NOT NULL AND user_id IS NOT NULL AND province_id IS NOT NULL AND final_total_amount IS NOT NULL
           AND original_total_amount IS NOT NULL
           AND coalesce(strftime(try_cast(create_time AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = create_time, false) AS valid
FROM typed
