WITH judged AS (
    SELECT strftime(l.arrived_at, '%Y-%m-%d') AS arrival_date, gross,
           CASE WHEN k.id IS NULL THEN 'no_sku' WHEN o.id IS NULL THEN 'no_order' WHEN p.id IS NULL THEN 'no_province'
                WHEN u.id IS NULL THEN 'no_user' ELSE 'kept' END AS outcome
    FROM $lines l LEFT JOIN $skus k ON k.id = l.sku_id LEFT JOIN $orders o ON o.id = l.order_id
    LEFT JOIN $provinces p ON p.id = o.province_id LEFT JOIN $users u ON u.id = o.user_id
)
SELECT arrival_date, outcome, count(*) AS line_count, sum(gross)::DOUBLE AS gross_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS line_share
FROM judged GROUP BY arrival_date, outcome
