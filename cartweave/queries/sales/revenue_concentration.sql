WITH earning AS (
    SELECT client_id, product_id,
           CAST(sum(CAST(product_price AS DECIMAL(20, 4)) * quantity) AS DECIMAL(28, 4)) AS revenue
    FROM sale_orders JOIN order_items USING (unique_order_id)
    WHERE product_id IS NOT NULL
    GROUP BY ALL
    HAVING revenue > 0
)
SELECT *, row_number() OVER ranked AS revenue_rank,
       CAST(sum(revenue) OVER ranked AS DOUBLE) / sum(revenue) OVER shop AS cumulative_share,
       CASE WHEN sum(revenue) OVER ranked - revenue < 0.80 * sum(revenue) OVER shop THEN 'A'
            WHEN sum(revenue) OVER ranked - revenue < 0.95 * sum(revenue) OVER shop THEN 'B'
            ELSE 'C' END AS revenue_class
FROM earning
WINDOW shop AS (PARTITION BY client_id),
       ranked AS (PARTITION BY client_id ORDER BY revenue DESC, product_id)
