-- uses: new_customers
SELECT * EXCLUDE (client_id) FROM new_customers
