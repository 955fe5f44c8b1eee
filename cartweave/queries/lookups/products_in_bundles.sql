SELECT internal_product_id, client_id, product_id
FROM products
WHERE internal_product_id IN (SELECT internal_product_id FROM bundle_items)
