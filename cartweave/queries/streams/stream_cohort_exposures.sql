-- uses: visitor_requests
SELECT client_id, visitor_id, product_ids, cohort, min(search_date) AS first_exposed,
       count(DISTINCT search_date) AS exposures
FROM visitor_requests
WHERE lower(page_type) = 'catalog_product_view' AND product_ids IS NOT NULL
  AND CASE cohort WHEN 'control' THEN bundle_id_list = '' ELSE bundle_id_list <> '' END
GROUP BY ALL
