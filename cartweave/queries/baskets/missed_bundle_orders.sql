-- uses: sold_products
WITH wanted AS (
    SELECT c.client_id, config_id, bundle_id, product_id,
           count(*) OVER (PARTITION BY bundle_id) AS size
    FROM bundles
    JOIN configs c USING (config_id)
    JOIN bundle_items USING (bundle_id)
    JOIN products USING (internal_product_id)
    WHERE status_code = 1 AND product_id IS NOT NULL
    GROUP BY c.client_id, config_id, bundle_id, product_id
), contained AS (
    SELECT bundle_id, config_id, client_order_id
    FROM wanted JOIN sold_products USING (client_id, product_id)
    GROUP BY bundle_id, config_id, size, unique_order_id, client_order_id
    HAVING size >= 2 AND count(*) = size
)
SELECT bundle_id, config_id, count(*) AS containing_orders,
       count(*) FILTER (tracked IS NULL) AS untracked_orders
FROM contained
LEFT JOIN (SELECT DISTINCT bundle_id, client_order_id, TRUE AS tracked FROM bundle_orders)
    USING (bundle_id, client_order_id)
GROUP BY ALL
