-- A link whose child table is empty is missing here; the query reports it with zeros.
WITH children(link, value, found) AS (
    SELECT 'bundles.config_id', config_id, config_id IN (SELECT config_id FROM configs) FROM bundles
    UNION ALL
    SELECT 'bundle_items.bundle_id', bundle_id, bundle_id IN (SELECT bundle_id FROM bundles)
    FROM bundle_items
    UNION ALL
    SELECT 'bundle_orders.bundle_id', bundle_id, bundle_id IN (SELECT bundle_id FROM bundles)
    FROM bundle_orders
    UNION ALL
    SELECT 'itemsets.existing_bundle_id', nullif(existing_bundle_id, 0),
           existing_bundle_id IN (SELECT bundle_id FROM bundles)
    FROM itemsets
    UNION ALL
    SELECT 'bundle_items.internal_product_id', internal_product_id,
           internal_product_id IN (SELECT internal_product_id FROM products)
    FROM bundle_items
    UNION ALL
    SELECT 'order_items.unique_order_id', unique_order_id,
           unique_order_id IN (SELECT unique_order_id FROM sale_orders)
    FROM order_items
    UNION ALL
    SELECT 'sale_orders.customer_id', nullif(customer_id, 0),
           customer_id IN (SELECT id FROM shop_customers)
    FROM sale_orders
)
SELECT link, count(*) AS child_rows, count(*) - count(value) AS unset_rows,
       count(value) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT found) AS orphan_keys
FROM children
GROUP BY link
