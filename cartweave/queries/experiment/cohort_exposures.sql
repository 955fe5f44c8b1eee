-- uses: cohort_requests
SELECT DISTINCT client_id, visitor_id, search_date, product_ids, cohort
FROM cohort_requests
WHERE search_date >= DATE '2016-11-24' AND search_date < DATE '2017-01-01'
  AND lower(page_type) = 'catalog_product_view'
  AND CASE cohort WHEN 'control' THEN bundle_id_list = '' ELSE bundle_id_list <> '' END
