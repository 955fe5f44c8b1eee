SELECT unique_order_id, client_id, order_amount, currency_code
FROM sale_orders
ORDER BY order_amount DESC NULLS LAST, unique_order_id
LIMIT 100
