WITH changes AS (
    SELECT *, try_cast(regexp_extract(record_id, $whole) AS BIGINT) AS id, record ->> '/create_time' AS created,
           try_cast(regexp_extract(record ->> '/final_total_amount', $decimal) AS DECIMAL(38, 10)) AS paid
    FROM $records
    WHERE source_table = 'order_info' AND lower(change_type) IN ('insert', 'bootstrap-insert', 'update', 'delete')
), last_changes AS (
    FROM changes WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, element_no DESC) = 1
)
SELECT CASE WHEN length(created) >= 13 THEN created[:10] END AS create_date, record ->> '/order_status' AS order_status,
       count(*) AS order_count, coalesce(sum(paid), 0)::DOUBLE AS amount
FROM last_changes WHERE lower(change_type) <> 'delete' GROUP BY ALL
