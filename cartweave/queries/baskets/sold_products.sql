SELECT DISTINCT client_id, unique_order_id, client_order_id, product_id
FROM sale_orders JOIN order_items USING (unique_order_id)
WHERE lower(order_status) IN ('complete', 'processing') AND product_id IS NOT NULL
