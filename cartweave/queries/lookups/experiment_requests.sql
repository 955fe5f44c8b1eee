SELECT id, client_id, search_date
FROM bundle_requests
WHERE search_date >= DATE '2016-11-24' AND search_date < DATE '2017-01-01'
