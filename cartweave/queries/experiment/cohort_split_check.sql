-- uses: cohort_requests
SELECT client_id, CAST(search_date AS DATE) AS request_date,
       count(DISTINCT visitor_id) AS visitors,
       count(DISTINCT visitor_id) FILTER (cohort = 'control') AS control_visitors,
       count(DISTINCT visitor_id) FILTER (cohort = 'control' AND bundle_id_list <> '')
           AS leaked_visitors,
       pow(control_visitors - visitors / 4, 2) / (3 * visitors / 16) AS chi_square,
       chi_square > 10.828 AS skewed
FROM cohort_requests
WHERE search_date IS NOT NULL
GROUP BY client_id, request_date
