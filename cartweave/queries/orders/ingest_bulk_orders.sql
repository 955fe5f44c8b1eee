-- uses: new_customers
WITH customers AS (
    SELECT id, email FROM shop_customers UNION ALL SELECT id, email FROM new_customers
), added_orders AS (
    SELECT DISTINCT coalesce(c.id, 0) AS customer_id,
           s.* EXCLUDE (id, email, name, first_name, last_name)
    FROM staged_orders s LEFT JOIN customers c ON lower(c.email) = lower(s.email)
), all_orders AS (
    SELECT client_id, client_order_id, TRUE AS attached FROM sale_orders
    UNION ALL
    SELECT client_id, client_order_id, TRUE FROM added_orders
), lines AS (
    SELECT client_id, attached, CAST(product_price AS DECIMAL(20, 4)) * quantity AS total
    FROM (SELECT DISTINCT * FROM staged_items)
    LEFT JOIN all_orders USING (client_id, client_order_id)
)
SELECT client_id,
       (SELECT count(*) FROM new_customers WHERE client_id = c.client_id) AS customers_added,
       (SELECT count(*) FROM added_orders WHERE client_id = c.client_id) AS orders_added,
       (SELECT count(*) FROM added_orders WHERE client_id = c.client_id AND customer_id = 0)
           AS guest_orders,
       (SELECT count(attached) FROM lines WHERE client_id = c.client_id) AS lines_added,
       (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28, 4))
        FROM lines WHERE client_id = c.client_id AND attached) AS line_value,
       (SELECT count(*) FROM lines WHERE client_id = c.client_id
       AND attached IS NULL) AS orphan_lines
FROM (SELECT client_id FROM staged_orders UNION SELECT client_id FROM staged_items) c
WHERE client_id IS NOT NULL
