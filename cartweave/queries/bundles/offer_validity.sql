WITH served AS (
    SELECT DISTINCT id, client_id, trim(token, ' ') AS token
    FROM bundle_requests, unnest(string_split(bundle_id_list, ',')) AS listed(token)
    WHERE client_id IS NOT NULL AND trim(token, ' ') <> ''
)
SELECT s.client_id,
       CASE WHEN b.bundle_id IS NULL THEN 'unknown'
            WHEN c.client_id IS DISTINCT FROM s.client_id THEN 'foreign'
            WHEN b.status_code = 1 THEN 'active' ELSE 'inactive' END AS state,
       count(DISTINCT token) AS bundle_ids, count(*) AS offers
FROM served s
LEFT JOIN bundles b ON CAST(b.bundle_id AS VARCHAR) = token
LEFT JOIN configs c USING (config_id)
GROUP BY ALL
