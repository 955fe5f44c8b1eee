SELECT id, client_id, client_order_id,
       CASE
           WHEN client_id IS NULL THEN 'no_client'
           WHEN coalesce(client_order_id, '') = '' THEN 'no_order_id'
           WHEN order_time IS NULL THEN 'no_time'
           WHEN order_amount IS NULL OR order_amount < 0 THEN 'bad_amount'
           WHEN id < max(id) OVER (PARTITION BY client_id, client_order_id) THEN 'superseded'
           WHEN EXISTS (SELECT 1 FROM sale_orders o
                        WHERE o.client_id = s.client_id AND o.client_order_id = s.client_order_id)
               THEN 'loaded_before'
           WHEN NOT EXISTS (SELECT 1 FROM staged_items i
                            WHERE i.client_id = s.client_id
                              AND i.client_order_id = s.client_order_id)
               THEN 'no_lines'
           WHEN EXISTS (SELECT 1 FROM staged_items i
                        WHERE i.client_id = s.client_id AND i.client_order_id = s.client_order_id
                          AND (product_id IS NULL OR coalesce(product_price, -1) < 0
                               OR coalesce(quantity, 0) < 1))
               THEN 'bad_line'
           ELSE 'ok'
       END AS verdict
FROM staged_orders s
