WITH tracked AS (
    SELECT client_id, client_order_id, coalesce(sum(discount_amount), 0) AS given
    FROM bundle_orders JOIN bundles USING (bundle_id) JOIN configs USING (config_id)
    GROUP BY ALL
)
SELECT o.*, given IS NOT NULL AS has_bundle, coalesce(given, 0) AS bundle_discount
FROM sale_orders o LEFT JOIN tracked USING (client_id, client_order_id)
WHERE lower(order_status) IN ('complete', 'processing')
