SELECT unique_order_id, min(id) AS first_line_id, max(id) AS last_line_id
FROM order_items
GROUP BY ALL
