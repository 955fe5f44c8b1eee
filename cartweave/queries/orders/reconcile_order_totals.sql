-- uses: basket_totals
SELECT unique_order_id, client_id, line_count, basket_total,
       CAST(basket_total - abs(coalesce(discount_amount, 0)) + coalesce(tax_amount, 0)
            + coalesce(shipping_amount, 0) AS DECIMAL(28, 4)) AS expected_amount,
       CAST(order_amount - expected_amount AS DECIMAL(28, 4)) AS difference
FROM sale_orders JOIN basket_totals USING (unique_order_id)
WHERE difference IS NULL OR abs(difference) > 0.01
