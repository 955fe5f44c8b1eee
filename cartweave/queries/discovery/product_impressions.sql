SELECT client_id, product_ids AS product_id, count(*) AS impression_count
FROM bundle_requests
WHERE lower(page_type) = 'catalog_product_view' AND client_id IS NOT NULL
  AND product_ids IS NOT NULL
GROUP BY ALL
