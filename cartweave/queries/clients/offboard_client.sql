WITH own_configs AS (
    SELECT config_id FROM configs WHERE client_id = 5
), own_bundles AS (
    SELECT bundle_id FROM bundles WHERE config_id IN (FROM own_configs)
), own_orders AS (
    SELECT unique_order_id FROM sale_orders WHERE client_id = 5
), owned AS (
    SELECT 'configs' AS table_name, client_id = 5 AS is_owned FROM configs
    UNION ALL SELECT 'products', client_id = 5 FROM products
    UNION ALL SELECT 'sale_orders', client_id = 5 FROM sale_orders
    UNION ALL SELECT 'staged_orders', client_id = 5 FROM staged_orders
    UNION ALL SELECT 'staged_items', client_id = 5 FROM staged_items
    UNION ALL SELECT 'bundle_requests', client_id = 5 FROM bundle_requests
    UNION ALL SELECT 'bundles', config_id IN (FROM own_configs) FROM bundles
    UNION ALL SELECT 'itemsets', config_id IN (FROM own_configs) FROM itemsets
    UNION ALL SELECT 'bundle_items', bundle_id IN (FROM own_bundles) FROM bundle_items
    UNION ALL SELECT 'bundle_orders', bundle_id IN (FROM own_bundles) FROM bundle_orders
    UNION ALL SELECT 'order_items', unique_order_id IN (FROM own_orders) FROM order_items
), judged AS (
    SELECT table_name, is_owned, false AS is_shared FROM owned
    UNION ALL
    SELECT 'shop_customers',
        id > 0 AND EXISTS (FROM sale_orders WHERE customer_id = id AND client_id = 5),
        EXISTS (FROM sale_orders WHERE customer_id = id AND client_id <> 5)
    FROM shop_customers
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (is_owned) AS rows_exported,
    count(*) FILTER (is_owned AND NOT is_shared) AS rows_removed,
    rows_before - rows_removed AS rows_after
FROM judged
GROUP BY table_name
