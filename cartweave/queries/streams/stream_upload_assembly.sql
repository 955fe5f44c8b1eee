WITH headers AS (
    SELECT client_id, client_order_id, max(id) AS staged_id FROM staged_orders GROUP BY ALL
), baskets AS (
    SELECT client_id, client_order_id, count(*) AS lines,
           sum(CAST(product_price AS DECIMAL(20, 4)) * quantity) AS total
    FROM (SELECT DISTINCT * FROM staged_items)
    GROUP BY ALL
)
SELECT client_id, client_order_id,
       CASE WHEN lines IS NULL THEN 'awaiting_lines' WHEN staged_id IS NULL THEN 'awaiting_header'
            ELSE 'assembled' END AS state,
       staged_id, coalesce(lines, 0) AS line_count,
       CAST(coalesce(total, 0) AS DECIMAL(28, 4)) AS basket_total
FROM headers FULL JOIN baskets USING (client_id, client_order_id)
WHERE client_id IS NOT NULL AND client_order_id IS NOT NULL
