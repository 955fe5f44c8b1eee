-- uses: cohort_requests
SELECT i.id AS line_id, unique_order_id, r.id AS request_id, r.search_date AS viewed_at,
       CASE WHEN r.id IS NOT NULL THEN coalesce(r.bundle_id_list, '') <> '' END AS bundles_shown
FROM order_items i
JOIN sale_orders o USING (unique_order_id)
LEFT JOIN cohort_requests r
  ON r.client_id = o.client_id AND r.visitor_id = lower(o.visitor_id)
 AND r.product_ids = i.product_id AND lower(r.page_type) = 'catalog_product_view'
 AND r.search_date BETWEEN o.order_time - INTERVAL 7 DAY AND o.order_time
QUALIFY row_number() OVER (PARTITION BY i.id ORDER BY r.search_date DESC, r.id DESC) = 1
