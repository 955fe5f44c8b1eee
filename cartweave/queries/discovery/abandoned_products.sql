WITH last_carts AS (
    SELECT id, client_id, product_ids,
           NOT EXISTS (SELECT 1 FROM sale_orders o
                       WHERE o.client_id = r.client_id AND o.order_time >= r.search_date
                         AND lower(o.visitor_id) = lower(r.client_visitor_id)
                         AND lower(o.order_status) IN ('complete', 'processing')) AS left_behind
    FROM bundle_requests r
    WHERE lower(page_type) = 'checkout_cart' AND client_visitor_id <> ''
      AND client_id IS NOT NULL AND search_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, lower(client_visitor_id)
                               ORDER BY search_date DESC, id DESC) = 1
)
SELECT client_id, trim(token, ' ') AS product_id, count(DISTINCT id) AS carts,
       count(DISTINCT id) FILTER (left_behind) AS abandoned
FROM last_carts, unnest(string_split(product_ids, ',')) AS listed(token)
WHERE trim(token, ' ') <> ''
GROUP BY ALL
