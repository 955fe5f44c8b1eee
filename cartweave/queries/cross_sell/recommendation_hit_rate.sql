-- uses: top_recommendations
WITH baskets AS (
    SELECT client_id, unique_order_id, arg_min(product_id, id) AS first_product,
           list(product_id) AS bought
    FROM sale_orders JOIN order_items USING (unique_order_id)
    WHERE lower(order_status) IN ('complete', 'processing') AND product_id IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT product_id) >= 2
), suggestions AS (
    SELECT config_id, rank, a.product_id AS anchor, p.product_id AS partner
    FROM top_recommendations
    JOIN products a ON a.internal_product_id = anchor_id
    JOIN products p ON p.internal_product_id = partner_id
)
SELECT c.config_id, k,
       count(DISTINCT unique_order_id) AS order_count,
       count(DISTINCT unique_order_id) FILTER (rank IS NOT NULL) AS covered_orders,
       count(DISTINCT unique_order_id)
           FILTER (rank <= k AND partner <> anchor AND list_contains(bought, partner))
               AS hit_orders,
       hit_orders / nullif(covered_orders, 0) AS hit_rate
FROM (SELECT config_id, client_id, unnest([1, 2, 3, 4, 5]) AS k FROM configs) c
LEFT JOIN baskets b USING (client_id)
LEFT JOIN suggestions s ON s.config_id = c.config_id AND s.anchor = b.first_product
GROUP BY c.config_id, k
