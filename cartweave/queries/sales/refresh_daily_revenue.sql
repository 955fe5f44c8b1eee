WITH loaded AS (
    SELECT client_id, client_order_id, order_status, order_time, order_amount FROM sale_orders
    QUALIFY unique_order_id = max(unique_order_id) OVER (PARTITION BY client_id, client_order_id)
), uploaded AS (
    SELECT client_id, client_order_id, order_status, order_time, order_amount FROM staged_orders
    QUALIFY id = max(id) OVER (PARTITION BY client_id, client_order_id)
), versions AS (
    SELECT FALSE AS is_new, * FROM loaded
    UNION ALL SELECT TRUE, * FROM uploaded
    UNION ALL SELECT TRUE, * FROM loaded ANTI JOIN uploaded USING (client_id, client_order_id)
)
SELECT client_id, CAST(order_time + INTERVAL 1 HOUR AS DATE) AS order_date,
       count(*) FILTER (NOT is_new) AS orders_before,
       CAST(coalesce(sum(order_amount) FILTER (NOT is_new), 0) AS DECIMAL(28, 4)) AS revenue_before,
       count(*) FILTER (is_new) AS order_count,
       CAST(coalesce(sum(order_amount) FILTER (is_new), 0) AS DECIMAL(28, 4)) AS revenue
FROM versions
WHERE client_id IS NOT NULL AND client_order_id IS NOT NULL AND order_time IS NOT NULL
  AND lower(order_status) IN ('complete', 'processing')
GROUP BY ALL
