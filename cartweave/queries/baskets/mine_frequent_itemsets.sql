-- uses: sold_products
WITH items AS (
    SELECT c.config_id, s.unique_order_id, min(p.internal_product_id) AS item
    FROM configs c
    JOIN sold_products s USING (client_id)
    JOIN products p USING (feed_id, product_id)
    GROUP BY c.config_id, s.unique_order_id, s.product_id
), pairs AS (
    SELECT config_id, unique_order_id, a.item AS a, b.item AS b
    FROM items a JOIN items b USING (config_id, unique_order_id)
    WHERE a.item < b.item
), occurrences AS (
    SELECT config_id, [a, b] AS ids FROM pairs
    UNION ALL
    SELECT config_id, [a, b, item] FROM pairs JOIN items USING (config_id, unique_order_id)
    WHERE b < item AND config_id <> 17
)
SELECT config_id, array_to_string(ids, ',') AS frequent_item_set, len(ids) AS item_count,
       count(*) AS purchase_count
FROM occurrences
GROUP BY config_id, ids
HAVING count(*) >= 2
