WITH bought AS (
    SELECT bundle_id, count(DISTINCT client_order_id) AS orders, max(order_time) AS last_order
    FROM bundles
    JOIN configs USING (config_id)
    JOIN bundle_orders USING (bundle_id)
    JOIN sale_orders USING (client_id, client_order_id)
    WHERE lower(order_status) IN ('complete', 'processing')
    GROUP BY ALL
)
SELECT bundle_id, coalesce(orders, purchase_count) AS purchase_count,
       list_max([last_action_date, last_order]) AS last_action_date, orders IS NOT NULL AS recounted
FROM bundles LEFT JOIN bought USING (bundle_id)
