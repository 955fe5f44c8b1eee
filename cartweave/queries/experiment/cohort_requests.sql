SELECT *, lower(client_visitor_id) AS visitor_id,
       CASE WHEN right(visitor_id, 1) IN ('7', '8', '9', 'f') THEN 'control' ELSE 'treatment' END
           AS cohort
FROM bundle_requests
WHERE client_id IS NOT NULL AND client_visitor_id <> ''
