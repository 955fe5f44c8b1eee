WITH baskets AS (
    SELECT client_id, unique_order_id,
           CAST(sum(CAST(product_price AS DECIMAL(20, 4)) * quantity) AS DECIMAL(28, 4))
               AS basket_total
    FROM sale_orders JOIN order_items USING (unique_order_id)
    GROUP BY ALL
)
SELECT * FROM baskets
WINDOW shop AS (PARTITION BY client_id)
QUALIFY basket_total * count(basket_total) OVER shop > sum(basket_total) OVER shop
