WITH steps AS (
    SELECT client_id, lower(client_visitor_id) AS visitor, search_date, product_ids AS product_id,
           lead(product_ids) OVER visit AS next_product_id,
           lead(search_date) OVER visit AS next_date
    FROM bundle_requests
    WHERE lower(page_type) = 'catalog_product_view' AND client_visitor_id <> ''
      AND product_ids <> ''
      AND client_id IS NOT NULL AND search_date IS NOT NULL
    WINDOW visit AS (PARTITION BY client_id, lower(client_visitor_id) ORDER BY search_date, id)
), counted AS (
    SELECT client_id, product_id, next_product_id, count(DISTINCT visitor) AS visitors
    FROM steps
    WHERE next_product_id <> product_id AND next_date <= search_date + INTERVAL 30 MINUTE
    GROUP BY ALL
)
SELECT client_id, product_id,
       CAST(row_number() OVER (PARTITION BY client_id, product_id
                               ORDER BY visitors DESC, next_product_id) AS INTEGER) AS rank,
       next_product_id, visitors
FROM counted
QUALIFY rank <= 5
