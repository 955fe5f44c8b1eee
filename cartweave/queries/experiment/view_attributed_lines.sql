-- uses: cohort_exposures, december_orders
SELECT c.config_id, i.id AS line_id, o.cohort, unique_order_id, i.product_id, i.product_price,
       i.quantity,
       CAST(CAST(i.product_price AS DECIMAL(20, 4)) * i.quantity AS DECIMAL(28, 4)) AS total_price
FROM configs c JOIN december_orders o USING (client_id) JOIN order_items i USING (unique_order_id)
WHERE lower(i.product_name) LIKE '%zelquora%'
  AND EXISTS (SELECT 1 FROM cohort_exposures e
              WHERE e.client_id = o.client_id AND e.visitor_id = o.visitor_id
                AND e.product_ids = i.product_id)
  AND EXISTS (SELECT 1
              FROM products p
              JOIN bundle_items USING (internal_product_id)
              JOIN bundles b USING (bundle_id)
              WHERE b.config_id = c.config_id AND p.client_id = o.client_id
                AND p.product_id = i.product_id AND lower(p.product_type) = 'simple'
                AND (o.cohort = 'treatment' OR p.feed_id = c.feed_id))
