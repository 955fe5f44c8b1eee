-- uses: sold_products
WITH categories AS (
    SELECT DISTINCT client_id, unique_order_id, category
    FROM sold_products JOIN products USING (client_id, product_id),
         unnest(category_ids) AS listed(category)
    WHERE category IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY client_id, category) AS holders,
           count(DISTINCT unique_order_id) OVER (PARTITION BY client_id) AS baskets
    FROM categories
)
SELECT a.client_id, a.category AS category_a, b.category AS category_b, count(*) AS orders_both,
       a.holders AS orders_a, b.holders AS orders_b,
       orders_both * a.baskets / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b USING (unique_order_id)
WHERE a.category < b.category
GROUP BY a.client_id, a.category, b.category, a.holders, b.holders, a.baskets
