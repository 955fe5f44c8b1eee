-- uses: attributed_order_amounts
SELECT config_id, CAST(order_time + INTERVAL 1 HOUR AS DATE) AS order_date,
       strftime(order_time + INTERVAL 1 HOUR, '%d %b %y') AS day_label,
       CAST(sum(a.order_amount) AS DECIMAL(28, 4)) AS total_order_amount,
       count(client_order_id) AS no_of_transactions,
       CAST(coalesce(sum(other_discount), 0) AS DECIMAL(28, 4)) AS other_discount_amount
FROM attributed_order_amounts a JOIN sale_orders USING (unique_order_id)
WHERE cohort = 'control'
GROUP BY ALL
