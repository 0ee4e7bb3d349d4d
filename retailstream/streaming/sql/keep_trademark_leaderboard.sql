WITH sums AS (
    SELECT strftime(l.create_time, '%Y-%m-%d') AS create_date, k.tm_id, sum(gross) AS gross
    FROM $lines l JOIN $skus k ON k.id = l.sku_id WHERE l.create_time IS NOT NULL AND k.tm_id IS NOT NULL GROUP BY ALL
)
SELECT create_date, (row_number() OVER (PARTITION BY create_date ORDER BY gross DESC, tm_id))::INTEGER AS place,
       tm_id, tm_name, gross::DOUBLE AS gross_amount
FROM sums LEFT JOIN $trademarks USING (tm_id) QUALIFY place <= 10
