-- uses: attributed_order_amounts, bundle_order_amount, core_item_labels
WITH bundled AS (
    SELECT config_id, order_time, client_order_id, bundle_amount
    FROM bundle_order_amount JOIN sale_orders USING (unique_order_id)
), cores AS (
    SELECT config_id, order_time, client_order_id, sum(core_product_price) AS core_price
    FROM core_item_labels
    GROUP BY ALL
)
SELECT config_id, CAST(order_time + INTERVAL 1 HOUR AS DATE) AS order_date,
       strftime(order_time + INTERVAL 1 HOUR, '%d %b %y') AS day_label,
       CAST(sum(a.order_amount) AS DECIMAL(28, 4)) AS total_order_amount,
       CAST(sum(coalesce(bundle_amount, 0)) AS DECIMAL(28, 4)) AS bundle_order_amount,
       CAST(sum(coalesce(core_price, 0)) AS DECIMAL(28, 4)) AS core_product_price,
       count(client_order_id) AS no_of_transactions,
       CAST(sum(bundle_discount) AS DECIMAL(28, 4)) AS bundle_discount_amount,
       CAST(sum(coalesce(other_discount, 0)) AS DECIMAL(28, 4)) AS other_discount_amount
FROM attributed_order_amounts a
JOIN sale_orders USING (unique_order_id)
LEFT JOIN bundled USING (config_id, order_time, client_order_id)
LEFT JOIN cores USING (config_id, order_time, client_order_id)
WHERE cohort = 'treatment'
GROUP BY ALL
