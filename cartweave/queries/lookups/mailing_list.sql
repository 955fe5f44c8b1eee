SELECT lower(email) AS email, name
FROM (SELECT 0 AS recency, id, email, name FROM shop_customers
      UNION ALL
      SELECT 1, id, email, name FROM staged_orders)
WHERE email IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(email) ORDER BY recency DESC, id DESC) = 1
