-- uses: attributed_lines
SELECT unique_order_id, count(*) AS line_count,
       CAST(sum(CAST(product_price AS DECIMAL(20, 4)) * quantity) AS DECIMAL(28, 4)) AS basket_total
FROM order_items SEMI JOIN attributed_lines USING (unique_order_id)
GROUP BY ALL
