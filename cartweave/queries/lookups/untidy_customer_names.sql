SELECT id, name, replace(name, '  ', ' ') AS tidy_name FROM shop_customers WHERE name LIKE '%  %'
