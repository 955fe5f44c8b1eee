SELECT * FROM sale_orders WHERE lower(order_status) IS DISTINCT FROM 'canceled'
