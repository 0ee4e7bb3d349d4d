WITH members AS MATERIALIZED $baskets, counts AS (
    SELECT spu_id, count(*) AS baskets FROM members GROUP BY spu_id
), pairs AS (
    SELECT a.spu_id, b.spu_id AS other_spu_id, count(*) AS together
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.spu_id <> b.spu_id GROUP BY ALL HAVING together >= 2
)
SELECT p.spu_id, (row_number() OVER (PARTITION BY p.spu_id ORDER BY together DESC, other_spu_id))::INTEGER AS place,
       other_spu_id, together, together / own.baskets AS confidence,
       together / own.baskets / (other.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM pairs p JOIN counts own ON own.spu_id = p.spu_id JOIN counts other ON other.spu_id = p.other_spu_id
QUALIFY place <= 5
