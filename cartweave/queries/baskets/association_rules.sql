-- uses: sold_products
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, product_id) AS holders,
           count(DISTINCT unique_order_id) OVER (PARTITION BY client_id) AS baskets
    FROM sold_products
)
SELECT a.client_id, a.product_id AS antecedent, b.product_id AS consequent, count(*) AS support,
       support / a.holders AS confidence, confidence / (b.holders / b.baskets) AS lift
FROM counted a JOIN counted b USING (unique_order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.client_id, a.product_id, b.product_id, a.holders, b.holders, b.baskets
HAVING support >= 2
