SELECT internal_product_id, product_type, price
FROM products
WHERE product_status = 1 AND client_product_status = 1 AND price > 0
  AND (lower(product_type) = 'simple' OR lower(product_type) = 'configurable')
