WITH latest AS (
    SELECT * FROM staged_orders
    WHERE email IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY lower(email))
)
SELECT (SELECT coalesce(max(id), 0) FROM shop_customers) + row_number() OVER (ORDER BY lower(email))
           AS id,
       email, replace(name, '  ', ' ') AS name, first_name, last_name, client_id
FROM latest s
WHERE client_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE lower(c.email) = lower(s.email))
