SELECT if(search_date < DATE '2016-11-24', 'archive', 'live') AS store, client_id,
       CAST(search_date AS DATE) AS request_date, count(*) AS row_count,
       count(*) FILTER (client_visitor_id = '') AS anonymous_rows, min(id) AS min_id,
       max(id) AS max_id
FROM bundle_requests
GROUP BY ALL
