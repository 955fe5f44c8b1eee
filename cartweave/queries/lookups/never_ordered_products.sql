SELECT internal_product_id, client_id, product_id
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i JOIN sale_orders o USING (unique_order_id)
                  WHERE o.client_id = p.client_id AND i.product_id = p.product_id)
