SELECT bundle_id, config_id, count(DISTINCT internal_product_id) AS member_count,
       count(DISTINCT internal_product_id) FILTER (
           product_status = 1 AND client_product_status = 1 AND price > 0
           AND list_contains(excluded_config_ids, config_id) IS NOT TRUE
       ) AS sellable_count
FROM bundles LEFT JOIN bundle_items USING (bundle_id) LEFT JOIN products USING (internal_product_id)
WHERE status_code = 1
GROUP BY ALL
HAVING sellable_count < 2
