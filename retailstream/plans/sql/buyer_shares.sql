WITH buyers AS (
    FROM $users WHERE id IN (
        SELECT o.user_id FROM $lines l JOIN $orders o ON o.id = l.order_id
        WHERE o.create_time::DATE = '2025-03-18' AND regexp_matches(l.sku_name, '[lL][aA][mM][pP]')
    )
), bands AS (
    SELECT 'gender' AS facet, $gender_name AS band FROM buyers
    UNION ALL SELECT 'age', coalesce($age_group, 'unknown') FROM buyers
)
SELECT facet, band, count(*) AS buyers, count(*) / (SELECT count(*) FROM buyers) AS share
FROM bands GROUP BY facet, band
