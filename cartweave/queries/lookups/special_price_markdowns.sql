WITH marked AS (
    SELECT internal_product_id, price - special_price AS markdown,
           CAST(markdown * 10000 AS HUGEINT) AS part,
           nullif(CAST(price * 10000 AS HUGEINT), 0) AS whole
    FROM products
    WHERE special_price > 0
)
SELECT internal_product_id, markdown,
       CAST(CAST(sign(part * whole) * ((2000000 * abs(part) + abs(whole)) // (2 * abs(whole)))
                 AS DECIMAL(28, 0)) * 0.0001 AS DECIMAL(28, 4)) AS markdown_pct
FROM marked
