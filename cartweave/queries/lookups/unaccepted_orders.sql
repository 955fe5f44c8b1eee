SELECT unique_order_id, client_id, order_status
FROM sale_orders
WHERE lower(order_status) NOT IN ('complete', 'processing')
