WITH windows AS (
    SELECT unnest([3, 24, 60, 600, 3600]) AS window_seconds
), tried AS (
    SELECT unnest([3, 24, 60, 600, 3600]) AS window_seconds, l.order_id, gross,
           abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) AS micros_apart
    FROM $lines l JOIN $orders o ON o.id = l.order_id
), judged AS (
    SELECT *, micros_apart > window_seconds::BIGINT * 1000000 AS lost FROM tried
)
SELECT window_seconds, count(*) FILTER (NOT lost) AS lines_caught, count(*) FILTER (lost) AS lines_lost,
       coalesce(sum(gross) FILTER (lost), 0)::DOUBLE AS gross_lost,
       count(DISTINCT order_id) - count(DISTINCT order_id) FILTER (lost) AS orders_whole
FROM windows LEFT JOIN judged USING (window_seconds) GROUP BY window_seconds
