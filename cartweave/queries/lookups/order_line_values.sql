SELECT id AS line_id, unique_order_id,
       CAST(CAST(product_price AS DECIMAL(20, 4)) * quantity AS DECIMAL(28, 4)) AS line_total
FROM order_items
