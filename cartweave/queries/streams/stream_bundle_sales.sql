WITH sales AS (
    SELECT bundle_id, client_order_id, coalesce(max(discount_amount), 0) AS discount
    FROM bundle_orders
    WHERE client_order_id IS NOT NULL
    GROUP BY ALL
)
SELECT bundle_id, config_id, count(*) AS sale_count,
       CAST(sum(discount) AS DECIMAL(28, 4)) AS discount_total
FROM sales JOIN bundles USING (bundle_id)
GROUP BY ALL
