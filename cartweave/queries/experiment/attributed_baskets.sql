-- uses: attributed_order_amounts, view_attributed_lines, bundle_purchase_lines
WITH credits AS (
    SELECT config_id, cohort, line_id AS id, TRUE AS found FROM view_attributed_lines
    UNION
    SELECT config_id, 'treatment', line_id, TRUE FROM bundle_purchase_lines
)
SELECT config_id, cohort, id AS line_id, unique_order_id, product_id,
       CAST(CAST(product_price AS DECIMAL(20, 4)) * quantity AS DECIMAL(28, 4)) AS line_total,
       found IS NOT NULL AS credited, basket_total
FROM attributed_order_amounts
JOIN order_items USING (unique_order_id)
LEFT JOIN credits USING (config_id, cohort, id)
