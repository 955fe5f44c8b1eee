-- uses: effective_price
SELECT c.config_id, b.bundle_id, b.product_count, b.purchase_count, p.internal_product_id,
       p.feed_id = c.feed_id AS in_feed, e.effective_price AS price,
       coalesce(c.affordability_upsell_price_limit, 0) AS price_limit
FROM configs c
JOIN bundles b USING (config_id)
JOIN bundle_items USING (bundle_id)
JOIN products p USING (internal_product_id)
JOIN effective_price e USING (internal_product_id)
WHERE b.status_code = 1 AND p.product_status = 1 AND p.client_product_status = 1 AND p.price > 0
  AND list_contains(p.excluded_config_ids, c.config_id) IS NOT TRUE
