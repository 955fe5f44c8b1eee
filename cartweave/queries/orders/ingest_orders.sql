-- uses: order_id_gaps
WITH collapsed AS (
    SELECT min(s.id) AS arrival, coalesce(c.id, 0) AS customer_id,
           s.* EXCLUDE (id, email, name, first_name, last_name)
    FROM staged_orders s LEFT JOIN shop_customers c ON lower(c.email) = lower(s.email)
    WHERE s.client_id IS NOT NULL
    GROUP BY ALL
)
SELECT (SELECT min(id) FROM order_id_gaps WHERE room >= (SELECT count(*) FROM collapsed))
           + row_number() OVER (ORDER BY arrival, customer_id) AS unique_order_id,
       * EXCLUDE (arrival)
FROM collapsed
