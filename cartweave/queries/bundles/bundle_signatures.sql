SELECT bundle_id, config_id,
       string_agg(internal_product_id, ',' ORDER BY internal_product_id) AS signature
FROM bundles JOIN bundle_items USING (bundle_id)
WHERE internal_product_id IS NOT NULL
GROUP BY ALL
