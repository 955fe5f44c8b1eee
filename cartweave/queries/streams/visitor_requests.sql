SELECT *, lower(client_visitor_id) AS visitor_id,
       if(right(visitor_id, 1) IN ('7', '8', '9', 'f'), 'control', 'treatment') AS cohort
FROM bundle_requests
WHERE client_id IS NOT NULL AND search_date IS NOT NULL AND client_visitor_id <> ''
