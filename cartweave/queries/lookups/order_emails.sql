SELECT unique_order_id, customer_id, email
FROM sale_orders LEFT JOIN shop_customers ON id = customer_id
