SELECT client_id,
       CASE WHEN bundle_id_list <> '' THEN 'served' WHEN bundle_id_list = '' THEN 'empty'
            ELSE 'unanswered' END AS outcome,
       count(*) AS requests
FROM bundle_requests
GROUP BY ALL
