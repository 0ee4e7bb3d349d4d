WITH entered AS (
    SELECT *, try_cast(regexp_extract(record_id, $whole) AS BIGINT) AS id, record ->> '/order_status' AS status
    FROM $records
    WHERE source_table = 'order_info' AND lower(change_type) IN ('insert', 'bootstrap-insert', 'update')
      AND id IS NOT NULL AND status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, status ORDER BY seq, element_no) = 1
), steps AS (
    SELECT status AS from_status, lead(status) OVER in_order AS to_status,
           (epoch_us(lead(arrived_at) OVER in_order) - epoch_us(arrived_at)) / 1e6 AS duration
    FROM entered WINDOW in_order AS (PARTITION BY id ORDER BY seq, element_no)
)
SELECT from_status, to_status, count(*) AS order_count, avg(duration) AS mean_seconds, max(duration) AS max_seconds
FROM steps WHERE to_status IS NOT NULL GROUP BY ALL
