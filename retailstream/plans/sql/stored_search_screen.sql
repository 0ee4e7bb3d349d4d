WITH found AS (
    SELECT *, user_gender AS gender, $gender_name AS gender_band,
           CASE WHEN user_age <= 20 THEN '20岁及以下' WHEN user_age <= 30 THEN '21岁到 30 岁'
                WHEN user_age > 30 THEN '30岁及以上' ELSE 'unknown' END AS age_band,
           row_number() OVER (ORDER BY user_id, sku_id) AS row_no, count(DISTINCT user_id) OVER () AS buyers
    FROM $sale_details WHERE dt = '2025-03-18' AND regexp_matches(sku_name, '[lL][aA][mM][pP]')
)
SELECT row_no, (row_no - 1) // 10 + 1 AS page, user_id, sku_id, sku_name, sku_category3_name, sku_num, order_count,
       order_amount, count(*) OVER () AS total,
       gender_band, count(DISTINCT user_id) OVER (PARTITION BY gender_band) / buyers AS gender_share,
       age_band, count(DISTINCT user_id) OVER (PARTITION BY age_band) / buyers AS age_share
FROM found
