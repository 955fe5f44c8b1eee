WITH orders AS (
    SELECT unique_order_id, client_id, CAST(date_trunc('month', order_time) AS DATE) AS month_start
    FROM sale_orders
), owners AS (
    SELECT bundle_id, client_id FROM bundles LEFT JOIN configs USING (config_id)
), facts AS (
    SELECT 'sale_orders' AS table_name, client_id, month_start, unique_order_id AS id FROM orders
    UNION ALL
    SELECT 'order_items', client_id, month_start, id
    FROM order_items LEFT JOIN orders USING (unique_order_id)
    UNION ALL
    SELECT 'bundle_requests', client_id, CAST(date_trunc('month', search_date) AS DATE), id
    FROM bundle_requests
    UNION ALL
    SELECT 'bundles', client_id, NULL, bundle_id FROM owners
    UNION ALL
    SELECT 'bundle_items', client_id, NULL, bundle_id
    FROM bundle_items LEFT JOIN owners USING (bundle_id)
    UNION ALL
    SELECT 'bundle_orders', client_id, NULL, bundle_id
    FROM bundle_orders LEFT JOIN owners USING (bundle_id)
)
SELECT table_name, client_id, month_start, count(*) AS row_count, min(id) AS min_id,
       max(id) AS max_id
FROM facts
GROUP BY ALL
