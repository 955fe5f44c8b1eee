SELECT * REPLACE (lower(visitor_id) AS visitor_id),
       CASE WHEN lower(right(visitor_id, 1)) IN ('7', '8', '9', 'f') THEN 'control'
            WHEN visitor_id <> '' THEN 'treatment' END AS cohort
FROM sale_orders
WHERE order_time >= DATE '2016-12-01' AND order_time < DATE '2017-01-01'
  AND lower(order_status) IN ('complete', 'processing')
