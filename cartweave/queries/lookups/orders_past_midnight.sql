SELECT unique_order_id, order_time, CAST(order_time AS DATE) + 1 AS order_date
FROM sale_orders
WHERE hour(order_time) = 23
