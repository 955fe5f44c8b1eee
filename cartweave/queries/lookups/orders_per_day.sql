SELECT CAST(order_time AS DATE) AS order_date, strftime(order_time, '%d %b %y') AS day_label,
       count(*) AS order_count
FROM sale_orders
GROUP BY ALL
