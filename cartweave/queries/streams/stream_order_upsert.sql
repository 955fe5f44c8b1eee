SELECT client_id, client_order_id, id AS staged_id, order_status, order_amount, order_time,
       discount_amount, email, count(*) OVER shop_order AS versions
FROM staged_orders
WHERE client_id IS NOT NULL AND client_order_id <> ''
WINDOW shop_order AS (PARTITION BY client_id, client_order_id)
QUALIFY id = max(id) OVER shop_order
