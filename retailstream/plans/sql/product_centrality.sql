WITH RECURSIVE members AS MATERIALIZED $baskets, links AS MATERIALIZED (
    SELECT a.spu_id AS source, b.spu_id AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.spu_id) AS part
    FROM members a JOIN members b ON a.order_id = b.order_id AND a.spu_id <> b.spu_id GROUP BY a.spu_id, b.spu_id
), nodes AS MATERIALIZED (
    SELECT source AS spu_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY source
), scores AS (
    SELECT 0 AS iteration, spu_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, target, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * part)
    FROM scores JOIN links ON source = spu_id WHERE iteration < 20 GROUP BY iteration, target, n
)
SELECT spu_id, neighbours, score FROM scores JOIN nodes USING (spu_id) WHERE iteration = 20
