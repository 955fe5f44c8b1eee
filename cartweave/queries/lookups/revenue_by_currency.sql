SELECT client_id, currency_code, CAST(sum(order_amount) AS DECIMAL(28, 4)) AS revenue
FROM sale_orders
WHERE lower(order_status) IN ('complete', 'processing')
GROUP BY ALL
