SELECT min(id) AS customer_id, count(DISTINCT id) - 1 AS duplicates,
       count(unique_order_id) AS order_count
FROM shop_customers LEFT JOIN sale_orders o ON o.customer_id = id
WHERE email IS NOT NULL
GROUP BY lower(email)
HAVING duplicates > 0
