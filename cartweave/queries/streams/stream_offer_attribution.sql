-- uses: visitor_requests
SELECT unique_order_id, r.id AS request_id, o.client_id,
       (epoch_us(order_time) - epoch_us(search_date)) // 1000000 AS seconds_before
FROM sale_orders o
JOIN visitor_requests r ON r.client_id = o.client_id AND r.visitor_id = lower(o.visitor_id)
WHERE bundle_id_list <> '' AND search_date BETWEEN order_time - INTERVAL 24 HOUR AND order_time
