-- The lines that a load appends, without their ids, which are given out in no particular order.
SELECT unique_order_id, i.* EXCLUDE (client_id, client_order_id)
FROM (SELECT DISTINCT * FROM staged_items) i JOIN sale_orders USING (client_id, client_order_id)
