-- uses: visitor_requests
SELECT client_id, date_trunc('hour', search_date) AS hour_start, count(*) AS requests,
       count(*) FILTER (bundle_id_list <> '') AS served,
       count(*) FILTER (bundle_id_list IS NULL) AS unanswered, served / requests AS fill_rate
FROM visitor_requests
WHERE lower(page_type) = 'catalog_product_view' AND cohort = 'treatment'
GROUP BY client_id, hour_start
