WITH lapsed AS (
    SELECT customer_id, max(order_time) AS last_order_time, count(*) AS orders_cleared
    FROM sale_orders JOIN shop_customers ON id = customer_id
    WHERE id > 0
    GROUP BY ALL
    HAVING count(*) FILTER (order_time < DATE '2016-12-01') = count(*)
), visitors AS (
    SELECT DISTINCT customer_id, client_id, lower(visitor_id) AS visitor
    FROM sale_orders
    WHERE visitor_id <> ''
)
SELECT *,
       (SELECT count(*) FROM visitors v WHERE v.customer_id = l.customer_id) AS visitors,
       (SELECT count(*) FROM visitors v JOIN bundle_requests r
            ON r.client_id = v.client_id AND lower(client_visitor_id) = visitor
        WHERE v.customer_id = l.customer_id) AS requests_cleared
FROM lapsed l
