SELECT internal_product_id,
       CAST(CASE WHEN special_price > 0 THEN special_price ELSE coalesce(price, 0) END
            AS DECIMAL(12, 4)) AS effective_price
FROM products
