SELECT internal_product_id, product_id, try_cast(product_id AS BIGINT) AS as_number,
       CAST(as_number AS VARCHAR) IS NOT DISTINCT FROM product_id AS survives
FROM products
WHERE regexp_full_match(product_id, '[0-9]+')
