-- uses: attributed_lines
-- DuckDB divides decimals as doubles, so the quotients are taken in whole ten-thousandths.
WITH amounts AS (
    SELECT config_id, cohort, unique_order_id, sum(total_price) AS order_amount
    FROM attributed_lines
    GROUP BY ALL
), baskets AS (
    SELECT unique_order_id, sum(CAST(product_price AS DECIMAL(20, 4)) * quantity) AS basket_total
    FROM order_items
    GROUP BY ALL
), tracked AS (
    SELECT config_id, client_order_id, 'treatment' AS cohort, sum(discount_amount) AS given
    FROM bundle_orders JOIN bundles USING (bundle_id)
    GROUP BY ALL
), shares AS (
    SELECT config_id, cohort, unique_order_id, amounts.order_amount, basket_total,
           coalesce(given, 0) AS bundle_discount,
           CAST((abs(coalesce(discount_amount, 0)) - bundle_discount) * 10000 AS HUGEINT) AS rest,
           nullif(CAST(basket_total * 10000 AS HUGEINT), 0) AS basket,
           sign(rest) * sign(basket) * ((2000000 * abs(rest) + abs(basket)) // (2 * abs(basket)))
               AS pct,
           CAST(amounts.order_amount * 10000 AS HUGEINT) AS amount,
           sign(amount) * ((abs(amount) * pct + 500000) // 1000000) AS share
    FROM amounts
    JOIN baskets USING (unique_order_id)
    JOIN sale_orders USING (unique_order_id)
    LEFT JOIN tracked USING (config_id, client_order_id, cohort)
)
SELECT config_id, cohort, unique_order_id,
       CAST(order_amount AS DECIMAL(28, 4)) AS order_amount,
       CAST(basket_total AS DECIMAL(28, 4)) AS basket_total,
       CAST(bundle_discount AS DECIMAL(28, 4)) AS bundle_discount,
       CAST(CAST(pct AS DECIMAL(28, 0)) * 0.0001 AS DECIMAL(28, 4)) AS other_pct,
       CAST(CASE WHEN pct > 0 THEN CAST(share AS DECIMAL(28, 0)) * 0.0001 ELSE 0 END
            AS DECIMAL(28, 4)) AS other_discount
FROM shares
