WITH newest AS (
    SELECT feed_id, product_id, internal_product_id AS id,
           CAST(if(special_price > 0, special_price, coalesce(price, 0)) AS DECIMAL(12, 4)) AS price
    FROM products
    WHERE product_id IS NOT NULL
    QUALIFY internal_product_id = max(internal_product_id) OVER (PARTITION BY feed_id, product_id)
), listed AS (
    SELECT DISTINCT c.config_id, n.product_id, s.feed_id AS source_feed, c.feed_id AS target_feed
    FROM configs c
    JOIN configs s ON s.config_id = c.source_config_id
    JOIN newest n ON n.feed_id IN (c.feed_id, s.feed_id)
)
SELECT l.config_id, l.product_id, s.id AS source_id, t.id AS target_id,
       s.price AS source_price, t.price AS target_price,
       CASE WHEN t.id IS NULL THEN 'only_source' WHEN s.id IS NULL THEN 'only_target'
            WHEN s.price = t.price THEN 'same' ELSE 'price_differs' END AS state
FROM listed l
LEFT JOIN newest s ON s.feed_id = l.source_feed AND s.product_id = l.product_id
LEFT JOIN newest t ON t.feed_id = l.target_feed AND t.product_id = l.product_id
