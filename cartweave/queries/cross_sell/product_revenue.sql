SELECT c.config_id, p.internal_product_id,
       CAST(sum(CAST(i.product_price AS DECIMAL(20, 4)) * i.quantity) AS DECIMAL(28, 4)) AS revenue
FROM configs c
JOIN products p ON p.feed_id = c.feed_id AND p.client_id = c.client_id
JOIN sale_orders o ON o.client_id = c.client_id
JOIN order_items i ON i.unique_order_id = o.unique_order_id AND i.product_id = p.product_id
WHERE p.product_status = 1 AND p.client_product_status = 1 AND p.price > 0
  AND list_contains(p.excluded_config_ids, c.config_id) IS NOT TRUE
  AND lower(p.visibility) <> 'not visible individually'
GROUP BY ALL
