-- uses: cohort_requests
SELECT DISTINCT client_id, visitor_id, cohort FROM cohort_requests
