-- uses: december_orders
WITH bought AS (
    SELECT DISTINCT c.config_id, i.id AS line_id, b.bundle_id, o.unique_order_id, i.product_id,
           i.product_price
    FROM configs c
    JOIN bundles b ON b.config_id = c.config_id
    JOIN bundle_orders t ON t.bundle_id = b.bundle_id
    JOIN december_orders o ON o.client_id = c.client_id AND o.client_order_id = t.client_order_id
    JOIN order_items i ON i.unique_order_id = o.unique_order_id
    JOIN bundle_items m ON m.bundle_id = b.bundle_id
    JOIN products p ON p.internal_product_id = m.internal_product_id AND p.product_id = i.product_id
                   AND p.feed_id = c.feed_id AND p.client_id = c.client_id
    WHERE lower(i.product_name) LIKE '%zelquora%'
)
SELECT *, line_id = min(line_id) OVER (PARTITION BY config_id, unique_order_id, bundle_id)
    AS is_core
FROM bought
