SELECT id, email, (SELECT count(*) FROM sale_orders WHERE customer_id = id) AS order_count
FROM shop_customers
