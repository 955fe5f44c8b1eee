SELECT id, unique_order_id, product_name FROM order_items WHERE product_name ILIKE '%zelquora%'
