-- uses: order_id_gaps
WITH uploads AS (
    SELECT * FROM staged_orders
    WHERE client_id IS NOT NULL AND client_order_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY client_id, client_order_id)
), updated AS (
    SELECT o.unique_order_id, o.customer_id, u.* EXCLUDE (id, email, name, first_name, last_name)
    FROM sale_orders o JOIN uploads u USING (client_id, client_order_id)
    EXCEPT
    SELECT * FROM sale_orders
), unseen AS (
    SELECT * FROM uploads ANTI JOIN sale_orders USING (client_id, client_order_id)
), merged AS (
    SELECT 'updated' AS action, unique_order_id AS origin_id, * FROM updated
    UNION ALL
    SELECT 'kept', unique_order_id, * FROM sale_orders ANTI JOIN updated USING (unique_order_id)
    UNION ALL
    SELECT 'inserted', u.id,
           (SELECT min(g.id) FROM order_id_gaps g WHERE room >= (SELECT count(*) FROM unseen))
               + row_number() OVER (ORDER BY u.id),
           (SELECT coalesce(min(c.id), 0) FROM shop_customers c
            WHERE lower(c.email) = lower(u.email)),
           u.* EXCLUDE (id, email, name, first_name, last_name)
    FROM unseen u
)
SELECT action, origin_id, unique_order_id, customer_id, client_id, client_order_id, order_status,
       order_amount, order_time, discount_amount
FROM merged
