-- uses: attributed_lines
SELECT config_id, line_id, o.order_time, o.client_order_id, i.product_name, i.product_price,
       l.quantity,
       coalesce(CAST(b.bundle_id AS VARCHAR), '-') AS bundle_label,
       CASE WHEN b.is_core THEN 'Yes' ELSE '-' END AS is_core_product,
       CAST(CASE WHEN b.is_core THEN coalesce(i.product_price, 0) ELSE 0 END AS DECIMAL(12, 4))
           AS core_product_price
FROM attributed_lines l
LEFT JOIN bundle_purchase_lines b USING (config_id, line_id)
JOIN order_items i ON i.id = l.line_id
JOIN sale_orders o ON o.unique_order_id = l.unique_order_id
WHERE l.cohort = 'treatment'
