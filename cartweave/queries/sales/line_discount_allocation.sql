-- DuckDB divides decimals as doubles, so the shares are taken in whole ten-thousandths.
WITH weighted AS (
    SELECT id AS line_id, unique_order_id,
           CAST(coalesce(CAST(product_price AS DECIMAL(20, 4)) * quantity, 0) AS DECIMAL(28, 4))
               AS line_total,
           CAST(greatest(line_total, 0) * 10000 AS HUGEINT) AS weight,
           CAST(abs(coalesce(discount_amount, 0)) * 10000 AS HUGEINT) AS discount
    FROM order_items JOIN sale_orders USING (unique_order_id)
), shares AS (
    SELECT *, nullif(sum(weight) OVER (PARTITION BY unique_order_id), 0) AS whole,
           sum(weight) OVER (PARTITION BY unique_order_id ORDER BY line_id) AS so_far,
           CAST(coalesce((2 * discount * so_far + whole) // (2 * whole), 0) AS DECIMAL(28, 0))
               * 0.0001 AS share
    FROM weighted
)
SELECT line_id, unique_order_id, line_total,
       CAST(share - lag(share, 1, 0) OVER (PARTITION BY unique_order_id ORDER BY line_id)
            AS DECIMAL(28, 4)) AS line_discount,
       CAST(line_total - line_discount AS DECIMAL(28, 4)) AS net_total
FROM shares
