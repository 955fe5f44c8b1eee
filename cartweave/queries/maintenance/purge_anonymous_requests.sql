WITH marked AS (
    SELECT client_id, id, (client_visitor_id = '') IS TRUE AS anonymous,
           anonymous
               AND row_number() OVER (PARTITION BY client_id, anonymous ORDER BY id DESC) <= 1000
               AS removed
    FROM bundle_requests
    WHERE client_id IS NOT NULL
)
SELECT client_id, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       min(id) FILTER (removed) AS lowest_removed_id,
       max(id) FILTER (removed) AS highest_removed_id,
       count(*) FILTER (anonymous AND NOT removed) AS anonymous_left,
       count(*) FILTER (NOT removed) AS rows_after
FROM marked
GROUP BY client_id
