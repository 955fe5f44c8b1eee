SELECT client_id, product_id, min(product_sku) AS product_sku, count(*) AS listings
FROM products
GROUP BY ALL
