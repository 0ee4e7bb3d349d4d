WITH running AS (
    SELECT l.order_id, l.seq, l.arrived_at, count(*) OVER so_far AS lines_seen, sum(l.gross) OVER so_far AS gross_seen,
           sum(l.gross) OVER so_far = coalesce(o.original_total_amount, 0) AS completes
    FROM $lines l JOIN $orders o
      ON o.id = l.order_id AND abs(epoch_us(o.arrived_at) - epoch_us(l.arrived_at)) <= 600000000
    WINDOW so_far AS (PARTITION BY l.order_id ORDER BY l.seq)
), deciding AS (
    FROM running
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY completes DESC, if(completes, seq, -seq)) = 1
)
SELECT o.id AS order_id, if(completes, 'complete', 'timed_out') AS outcome,
       if(completes, greatest(o.arrived_at, d.arrived_at), o.arrived_at + INTERVAL 600 SECOND) AS decided_at,
       coalesce(lines_seen, 0) AS lines_seen, coalesce(gross_seen, 0)::DOUBLE AS gross_seen
FROM $orders o LEFT JOIN deciding d ON d.order_id = o.id
