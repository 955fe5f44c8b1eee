-- uses: bundle_purchase_lines
SELECT config_id, unique_order_id, CAST(sum(product_price) AS DECIMAL(28, 4)) AS bundle_amount
FROM bundle_purchase_lines
GROUP BY ALL
