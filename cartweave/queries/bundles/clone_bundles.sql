-- uses: bundle_id_gaps
WITH translated AS (
    SELECT DISTINCT i.bundle_id, target.feed_id, target.internal_product_id AS member
    FROM bundle_items i
    JOIN products original USING (internal_product_id)
    JOIN products target ON target.product_id = original.product_id
), contents AS (
    SELECT bundle_id, feed_id, count(*) AS size, string_agg(member, ',' ORDER BY member) AS members
    FROM translated
    GROUP BY ALL
), needed AS (
    SELECT count(*) FROM configs c
    JOIN bundles b ON b.config_id = c.source_config_id AND b.status_code = 1
)
SELECT c.config_id, b.bundle_id AS source_bundle_id,
       (SELECT min(id) FROM bundle_id_gaps WHERE room >= (FROM needed))
           + row_number() OVER (ORDER BY c.config_id, b.bundle_id) AS bundle_id,
       bundle_type_id, product_count, purchase_count, 1 AS status_code,
       coalesce(t.size, 0) AS member_count, coalesce(t.members, '') AS members
FROM configs c
JOIN bundles b ON b.config_id = c.source_config_id AND b.status_code = 1
LEFT JOIN contents t ON t.bundle_id = b.bundle_id AND t.feed_id = c.feed_id
