WITH arrivals AS (
    SELECT 'bundle_requests' AS table_name, client_id, id, search_date AS time FROM bundle_requests
    UNION ALL
    SELECT 'sale_orders', client_id, unique_order_id, order_time FROM sale_orders
), delays AS (
    SELECT table_name, client_id, unnest([1, 60, 1440, 10080]) AS allowed_minutes,
           epoch_us(max(time) OVER (PARTITION BY table_name ORDER BY id)) - epoch_us(time) AS delay
    FROM arrivals
    WHERE time IS NOT NULL
)
SELECT table_name, client_id, allowed_minutes, count(*) AS row_count,
       count(*) FILTER (delay > CAST(allowed_minutes AS BIGINT) * 60000000) AS late_rows,
       max(delay) // 1000000 AS max_delay_seconds
FROM delays
GROUP BY ALL
