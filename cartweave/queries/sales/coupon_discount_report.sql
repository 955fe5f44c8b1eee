-- uses: accepted_orders
WITH per_order AS (
    SELECT client_id, coalesce(upper(trim(coupon_code, ' ')), '') AS coupon,
           abs(coalesce(discount_amount, 0)) AS discount, bundle_discount AS on_bundles,
           (SELECT coalesce(sum(CAST(product_price AS DECIMAL(20, 4)) * quantity), 0)
            FROM order_items i WHERE i.unique_order_id = o.unique_order_id) AS basket
    FROM accepted_orders o
), per_coupon AS (
    SELECT client_id, coupon, count(*) AS order_count,
           CAST(sum(basket) AS DECIMAL(28, 4)) AS basket_total,
           CAST(sum(discount) AS DECIMAL(28, 4)) AS total_discount,
           CAST(sum(on_bundles) AS DECIMAL(28, 4)) AS bundle_discount,
           CAST(sum(greatest(discount - on_bundles, 0)) AS DECIMAL(28, 4)) AS other_discount,
           CAST(other_discount * 10000 AS HUGEINT) AS part,
           nullif(CAST(basket_total * 10000 AS HUGEINT), 0) AS whole
    FROM per_order
    GROUP BY client_id, coupon
)
SELECT * EXCLUDE (part, whole),
       CAST(CAST(sign(whole) * ((2000000 * part + abs(whole)) // (2 * abs(whole)))
           AS DECIMAL(28, 0))
            * 0.0001 AS DECIMAL(28, 4)) AS other_pct
FROM per_coupon
