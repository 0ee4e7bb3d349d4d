WITH messages AS (
    SELECT 'startup_log' AS feed, seq AS record, seq, arrived_at, mid IS NULL AS no_subject,
           ts::HUGEINT * 1000 AS micros
    FROM startup_log
    UNION ALL SELECT 'order_info', id, seq, arrived_at, user_id IS NULL, epoch_us(create_time) FROM order_info
    UNION ALL SELECT 'order_detail', id, seq, arrived_at, order_id IS NULL, epoch_us(create_time) FROM order_detail
), judged AS (
    SELECT *, row_number() OVER (PARTITION BY feed, record ORDER BY seq) = 1 AS is_first,
           if(no_subject, NULL, epoch_us(arrived_at) - micros) AS delay
    FROM messages
)
SELECT feed, strftime(arrived_at, '%Y-%m-%d') AS arrival_date, count(*) AS delivered,
       count(*) FILTER (NOT is_first) AS repeats, count(*) FILTER (is_first AND delay IS NULL) AS unusable,
       count(*) FILTER (is_first AND delay > 60000000) AS late_60s,
       count(*) FILTER (is_first AND delay > 600000000) AS late_600s,
       count(*) FILTER (is_first AND delay < 0) AS from_future
FROM judged GROUP BY ALL
