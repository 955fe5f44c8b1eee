-- The highest order id and each dangling one above it, with the number of free ids that follow.
WITH top AS (SELECT greatest(0, max(unique_order_id)) AS id FROM sale_orders)
SELECT id, coalesce(lead(id) OVER (ORDER BY id) - 1, 9223372036854775807) - id AS room
FROM (FROM top UNION SELECT unique_order_id FROM order_items)
WHERE id >= (FROM top)
