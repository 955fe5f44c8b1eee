SELECT * FROM staged_orders
WHERE client_id IS NOT NULL AND client_order_id IS NOT NULL
QUALIFY id = max(id) OVER (PARTITION BY client_id, client_order_id)
