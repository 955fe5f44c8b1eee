SELECT client_id, count(*) AS requests, count(search_date) AS with_search_date,
       count(client_visitor_id) AS with_client_visitor_id, count(product_ids) AS with_product_ids,
       count(page_type) AS with_page_type
FROM bundle_requests
GROUP BY ALL
