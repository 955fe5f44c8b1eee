SELECT * FROM bundle_requests WHERE client_id IS NULL OR client_visitor_id IS DISTINCT FROM ''
