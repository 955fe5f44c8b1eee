-- uses: cohort_requests
WITH viewers AS (
    SELECT client_id, visitor_id, cohort, min(search_date) AS viewed_at
    FROM cohort_requests
    WHERE lower(page_type) = 'catalog_product_view' AND search_date IS NOT NULL
    GROUP BY ALL
), carts AS (
    SELECT *, (SELECT min(r.search_date) FROM cohort_requests r
               WHERE r.client_id = v.client_id AND r.visitor_id = v.visitor_id
                 AND lower(r.page_type) = 'checkout_cart'
                 AND r.search_date >= v.viewed_at) AS carted_at
    FROM viewers v
), journeys AS (
    SELECT *, EXISTS (SELECT 1 FROM sale_orders o
                      WHERE o.client_id = c.client_id AND lower(o.visitor_id) = c.visitor_id
                        AND lower(o.order_status) IN ('complete', 'processing')
                        AND o.order_time >= c.carted_at) AS bought
    FROM carts c
)
SELECT client_id, cohort, count(*) AS viewed, count(carted_at) AS carted,
       count(*) FILTER (bought) AS ordered
FROM journeys
GROUP BY ALL
