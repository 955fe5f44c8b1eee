-- uses: accepted_orders
WITH weekly AS (
    SELECT *, CAST(date_trunc('week', order_time + INTERVAL 1 HOUR) AS DATE) AS week_start
    FROM accepted_orders
    WHERE order_time IS NOT NULL
)
SELECT CASE grouping(client_id, week_start) WHEN 0 THEN 'week' WHEN 1 THEN 'client' ELSE 'all' END
           AS level,
       client_id, week_start, count(*) AS order_count,
       count(*) FILTER (has_bundle) AS bundle_order_count,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(28, 4)) AS revenue,
       CAST(coalesce(sum(order_amount) FILTER (has_bundle), 0) AS DECIMAL(28, 4)) AS bundle_revenue,
       bundle_order_count / nullif(order_count, 0) AS attach_rate
FROM weekly
GROUP BY ROLLUP (client_id, week_start)
