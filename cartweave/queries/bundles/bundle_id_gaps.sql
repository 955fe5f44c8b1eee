-- The highest bundle id and each dangling one above it, with the number of free ids that follow.
WITH top AS (SELECT greatest(0, max(bundle_id)) AS id FROM bundles)
SELECT id, coalesce(lead(id) OVER (ORDER BY id) - 1, 9223372036854775807) - id AS room
FROM (FROM top UNION SELECT bundle_id FROM bundle_items UNION SELECT bundle_id FROM bundle_orders)
WHERE id >= (FROM top)
