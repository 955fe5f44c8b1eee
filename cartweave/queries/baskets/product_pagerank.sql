WITH RECURSIVE seats AS (
    SELECT DISTINCT config_id, bundle_id, internal_product_id AS node
    FROM bundles JOIN bundle_items USING (bundle_id)
    WHERE status_code = 1
), links AS (
    SELECT a.config_id, a.node, b.node AS neighbour,
           count(*) / sum(count(*)) OVER (PARTITION BY a.config_id, a.node) AS share
    FROM seats a JOIN seats b USING (bundle_id)
    WHERE a.node <> b.node
    GROUP BY a.config_id, a.node, b.node
), nodes AS (
    SELECT config_id, node, count(*) AS neighbours, count(*) OVER (PARTITION BY config_id) AS n
    FROM links
    GROUP BY config_id, node
), ranks(step, config_id, node, n, pagerank) AS (
    SELECT 0, config_id, node, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, config_id, neighbour, n, 0.15 / n + 0.85 * sum(pagerank * share)
    FROM ranks JOIN links USING (config_id, node)
    WHERE step < 20
    GROUP BY step, config_id, neighbour, n
)
SELECT config_id, node AS internal_product_id, neighbours, pagerank
FROM ranks JOIN nodes USING (config_id, node)
WHERE step = 20
