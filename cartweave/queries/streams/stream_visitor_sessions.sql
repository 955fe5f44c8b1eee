-- uses: visitor_requests
WITH pauses AS (
    SELECT *, search_date - INTERVAL 30 MINUTE > lag(search_date) OVER (
               PARTITION BY client_id, visitor_id ORDER BY search_date
           ) AS after_pause
    FROM visitor_requests
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
               PARTITION BY client_id, visitor_id ORDER BY search_date
           ) AS visit
    FROM pauses
)
SELECT client_id, visitor_id, min(search_date) AS session_start, max(search_date) AS session_end,
       count(*) AS requests, count(*) FILTER (bundle_id_list <> '') AS served
FROM numbered
GROUP BY client_id, visitor_id, visit
