SELECT unique_order_id, CAST(coalesce(tax_amount, 0) AS DECIMAL(12, 4)) AS tax_amount,
       CAST(coalesce(shipping_amount, 0) AS DECIMAL(12, 4)) AS shipping_amount
FROM sale_orders
