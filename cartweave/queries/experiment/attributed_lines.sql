-- uses: view_attributed_lines, bundle_purchase_lines
SELECT config_id, cohort, line_id, unique_order_id, TRUE AS viewed, quantity, total_price
FROM view_attributed_lines
UNION ALL
SELECT config_id, 'treatment', line_id, unique_order_id, FALSE, 1, product_price
FROM bundle_purchase_lines b
WHERE NOT EXISTS (SELECT 1 FROM view_attributed_lines v
                  WHERE v.cohort = 'treatment' AND v.config_id = b.config_id
                    AND v.line_id = b.line_id)
