-- uses: affordable_partners
SELECT c.config_id, internal_product_id, e.effective_price,
       CASE
           WHEN (product_status = 1 AND client_product_status = 1) IS NOT TRUE THEN 'inactive'
           WHEN (price > 0) IS NOT TRUE THEN 'unpriced'
           WHEN list_contains(excluded_config_ids, c.config_id) THEN 'excluded'
           WHEN NOT EXISTS (SELECT 1 FROM anchor_products a
                            WHERE a.config_id = c.config_id AND a.anchor_id = internal_product_id)
               THEN 'unbundled'
           WHEN NOT EXISTS (SELECT 1 FROM sellable_pairs a
                            WHERE a.config_id = c.config_id AND a.anchor_id = internal_product_id)
               THEN 'no_partner'
           WHEN NOT EXISTS (SELECT 1 FROM affordable_partners a
                            WHERE a.config_id = c.config_id AND a.anchor_id = internal_product_id)
               THEN 'unaffordable'
           ELSE 'covered'
       END AS reason
FROM configs c JOIN products USING (feed_id) JOIN effective_price e USING (internal_product_id)
