WITH buyers AS (
    SELECT DISTINCT user_id, user_gender AS gender, user_age
    FROM $sale_details WHERE dt = '2025-03-18' AND regexp_matches(sku_name, '[lL][aA][mM][pP]')
), bands AS (
    SELECT 'gender' AS facet, $gender_name AS band FROM buyers
    UNION ALL SELECT 'age', CASE WHEN user_age <= 20 THEN '20岁及以下' WHEN user_age <= 30 THEN '21岁到 30 岁'
                                 WHEN user_age > 30 THEN '30岁及以上' ELSE 'unknown' END FROM buyers
)
SELECT facet, band, count(*) AS buyers, count(*) / (SELECT count(*) FROM buyers) AS share
FROM bands GROUP BY facet, band
