SELECT unique_order_id, count(i.id) AS line_count,
       CAST(coalesce(sum(CAST(product_price AS DECIMAL(20, 4)) * quantity), 0) AS DECIMAL(28, 4))
           AS basket_total
FROM sale_orders LEFT JOIN order_items i USING (unique_order_id)
GROUP BY ALL
