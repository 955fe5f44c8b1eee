-- uses: distinct_staged_lines
SELECT row_number() OVER (
           ORDER BY client_id NULLS FIRST, client_order_id NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, product_price NULLS FIRST, product_url NULLS FIRST,
                    product_sku NULLS FIRST, product_type NULLS FIRST, quantity NULLS FIRST
       ) AS line_number, *
FROM distinct_staged_lines
