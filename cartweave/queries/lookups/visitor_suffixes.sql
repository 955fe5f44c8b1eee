SELECT client_id, right(lower(client_visitor_id), 1) AS suffix,
       count(DISTINCT lower(client_visitor_id)) AS visitors
FROM bundle_requests
WHERE client_id IS NOT NULL AND client_visitor_id <> ''
GROUP BY ALL
