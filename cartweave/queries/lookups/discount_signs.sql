SELECT client_id, CAST(coalesce(sum(abs(discount_amount)), 0) AS DECIMAL(28, 4)) AS total_discount,
       count(*) FILTER (discount_amount < 0) AS negative_orders
FROM sale_orders
GROUP BY ALL
