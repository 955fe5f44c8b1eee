-- uses: attributed_lines
SELECT config_id, line_id, unique_order_id, viewed, count(*) AS copies, quantity,
       CAST(sum(total_price) AS DECIMAL(28, 4)) AS total_price
FROM attributed_lines
WHERE cohort = 'treatment'
GROUP BY ALL
