-- uses: bundle_purchase_lines
SELECT config_id, unique_order_id, bundle_id, line_id AS core_line_id
FROM bundle_purchase_lines
WHERE is_core
