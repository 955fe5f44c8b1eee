SELECT id, client_id, client_visitor_id IS NOT NULL AS anonymous
FROM bundle_requests
WHERE client_visitor_id IS NULL OR client_visitor_id = ''
