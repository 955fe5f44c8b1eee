-- uses: accepted_orders
WITH offered AS (
    SELECT DISTINCT id, client_id, search_date, nullif(lower(client_visitor_id), '') AS visitor,
           trim(token, ' ') AS token
    FROM bundle_requests, unnest(string_split(bundle_id_list, ',')) AS listed(token)
), bought AS (
    SELECT client_id, bundle_id, lower(visitor_id) AS visitor, order_time
    FROM accepted_orders JOIN bundle_orders USING (client_order_id)
)
SELECT b.bundle_id, config_id, count(DISTINCT o.id) AS offers,
       count(DISTINCT o.visitor) AS visitors,
       count(DISTINCT p.visitor) AS buyers, buyers / nullif(visitors, 0) AS conversion
FROM bundles b
LEFT JOIN configs c USING (config_id)
LEFT JOIN offered o ON o.client_id = c.client_id AND o.token = CAST(b.bundle_id AS VARCHAR)
LEFT JOIN bought p ON p.client_id = o.client_id AND p.bundle_id = b.bundle_id
                  AND p.visitor = o.visitor AND p.order_time >= o.search_date
GROUP BY b.bundle_id, config_id
