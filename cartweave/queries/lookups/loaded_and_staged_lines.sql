SELECT 'loaded' AS stage, * EXCLUDE (id, unique_order_id) FROM order_items
UNION ALL
SELECT 'staged', * EXCLUDE (client_id, client_order_id) FROM staged_items
