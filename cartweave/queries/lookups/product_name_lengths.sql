SELECT feed_id, CAST(max(length(product_name)) AS INTEGER) AS max_characters,
       CAST(max(strlen(product_name)) AS INTEGER) AS max_bytes
FROM products
GROUP BY ALL
