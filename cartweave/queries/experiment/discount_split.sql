-- uses: attributed_order_amounts
SELECT config_id, cohort, unique_order_id,
       CAST(abs(coalesce(discount_amount, 0)) AS DECIMAL(12, 4)) AS total_discount, bundle_discount,
       CAST(total_discount - bundle_discount AS DECIMAL(28, 4)) AS rest, other_pct
FROM attributed_order_amounts JOIN sale_orders USING (unique_order_id)
