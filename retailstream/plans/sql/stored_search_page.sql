SELECT row_number() OVER (ORDER BY user_id, sku_id) AS row_no, * EXCLUDE (dt), count(*) OVER () AS total
FROM $sale_details WHERE dt = '2025-03-18' AND regexp_matches(sku_name, '[lL][aA][mM][pP]')
QUALIFY row_no <= 10
