-- uses: basket_totals
SELECT unique_order_id, client_id,
       min(unique_order_id) OVER (PARTITION BY client_id, client_order_id) AS kept_order_id,
       line_count AS lines_removed, basket_total AS value_removed
FROM sale_orders JOIN basket_totals USING (unique_order_id)
WHERE client_order_id <> ''
QUALIFY unique_order_id > kept_order_id
