SELECT * FROM sale_orders
UNION ALL
SELECT NULL, NULL, * EXCLUDE (id, email, name, first_name, last_name) FROM staged_orders
