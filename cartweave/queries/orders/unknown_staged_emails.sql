SELECT id, email,
       email IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE lower(c.email) = lower(s.email))
           AS is_new,
       lower(email) NOT IN (SELECT lower(email) FROM shop_customers) AS is_new_strict
FROM staged_orders s
