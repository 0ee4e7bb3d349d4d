WITH kept AS $sales, placed AS (
    SELECT a.*, c.category2_id FROM $allocated a LEFT JOIN $categories c ON c.id = a.category3_id
), tiers AS (
    SELECT 'category3' AS tier, category2_id, category3_id, cents, sku_num, order_id FROM placed
    UNION ALL SELECT 'category2', category2_id, NULL, cents, sku_num, order_id FROM placed
    UNION ALL SELECT 'total', NULL, NULL, cents, sku_num, order_id FROM placed
)
SELECT tier, category2_id, category3_id, sum(cents) / 100 AS amount, coalesce(sum(sku_num), 0)::BIGINT AS sku_num,
       count(DISTINCT order_id) AS order_count
FROM tiers GROUP BY ALL
