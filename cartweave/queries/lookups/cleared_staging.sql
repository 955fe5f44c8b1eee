SELECT 'staged_orders' AS staging_table, count(*) AS rows_before, CAST(0 AS BIGINT) AS rows_after
FROM staged_orders
UNION ALL
SELECT 'staged_items', count(*), 0 FROM staged_items
