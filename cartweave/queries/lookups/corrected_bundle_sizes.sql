SELECT * REPLACE (coalesce(
    (SELECT nullif(count(DISTINCT internal_product_id), 0) FROM bundle_items i
     WHERE i.bundle_id = b.bundle_id),
    product_count
) AS product_count)
FROM bundles b
