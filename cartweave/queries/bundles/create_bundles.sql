-- uses: generate_bundles
SELECT bundle_id, fbp_id, frequent_item_set, g.config_id, product_count, g.purchase_count,
       bundle_type_id, status_code
FROM generate_bundles g JOIN itemsets ON fbp_id = origin_id
WHERE action = 'created'
