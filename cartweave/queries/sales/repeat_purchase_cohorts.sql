-- uses: accepted_orders
WITH histories AS (
    SELECT client_id, customer_id, CAST(date_trunc('week', order_time) AS DATE) AS week,
           first(week) OVER lifetime AS first_week, first(has_bundle) OVER lifetime AS with_bundle
    FROM accepted_orders
    WHERE customer_id > 0 AND order_time IS NOT NULL
    WINDOW lifetime AS (PARTITION BY client_id, customer_id ORDER BY order_time, unique_order_id)
), weekly AS (
    SELECT client_id, first_week, with_bundle,
           CAST((week - first_week) // 7 AS INTEGER) AS week_offset,
           count(DISTINCT customer_id) AS active_customers
    FROM histories
    GROUP BY ALL
)
SELECT w.*, founders.active_customers AS cohort_size, w.active_customers / cohort_size AS retention
FROM weekly w JOIN weekly founders USING (client_id, first_week, with_bundle)
WHERE founders.week_offset = 0
