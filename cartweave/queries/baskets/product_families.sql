WITH RECURSIVE seats AS (
    SELECT DISTINCT config_id, bundle_id, internal_product_id AS node
    FROM bundles JOIN bundle_items USING (bundle_id)
    WHERE status_code = 1 AND internal_product_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.config_id, a.node, b.node AS neighbour
    FROM seats a JOIN seats b USING (bundle_id)
), lowest(config_id, node, family_id) USING KEY (config_id, node) AS (
    SELECT DISTINCT config_id, node, node FROM seats
    UNION ALL
    SELECT l.config_id, l.neighbour, min(lowest.family_id)
    FROM lowest
    JOIN links l USING (config_id, node)
    JOIN recurring.lowest known ON known.config_id = l.config_id AND known.node = l.neighbour
    WHERE lowest.family_id < known.family_id
    GROUP BY ALL
)
SELECT config_id, node AS internal_product_id, family_id,
       count(*) OVER (PARTITION BY config_id, family_id) AS family_size
FROM lowest
