WITH totals AS (
    SELECT order_id AS id, count(*) AS n, sum(gross) AS gross FROM $lines WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT id AS order_id,
       CASE WHEN seq IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN gross < coalesce(original_total_amount, 0) THEN 'lines_short'
            WHEN gross > coalesce(original_total_amount, 0) THEN 'lines_over'
            WHEN coalesce(final_total_amount, 0) <> gross - coalesce(benefit_reduce_amount, 0) + coalesce(feight_fee, 0)
            THEN 'paid_mismatch' END AS problem,
       coalesce(n, 0) AS line_count, coalesce(gross, 0)::DOUBLE AS line_gross,
       original_total_amount::DOUBLE AS original_total_amount, final_total_amount::DOUBLE AS final_total_amount
FROM $orders FULL JOIN totals USING (id) WHERE problem IS NOT NULL
