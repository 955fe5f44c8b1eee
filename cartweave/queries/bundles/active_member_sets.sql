SELECT bundle_id, config_id, purchase_count, list_sort(list(DISTINCT internal_product_id)) AS items
FROM bundles JOIN bundle_items USING (bundle_id)
WHERE status_code = 1 AND internal_product_id IS NOT NULL
GROUP BY ALL
