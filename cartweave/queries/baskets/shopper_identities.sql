WITH RECURSIVE seats AS (
    SELECT DISTINCT client_id, lower(visitor_id) AS visitor_id, customer_id
    FROM sale_orders
    WHERE customer_id > 0 AND visitor_id <> ''
), links AS (
    SELECT DISTINCT client_id, a.customer_id, b.customer_id AS neighbour
    FROM seats a JOIN seats b USING (client_id, visitor_id)
), lowest(client_id, customer_id, shopper_id) USING KEY (client_id, customer_id) AS (
    SELECT DISTINCT client_id, customer_id, customer_id FROM seats
    UNION ALL
    SELECT l.client_id, l.neighbour, min(lowest.shopper_id)
    FROM lowest
    JOIN links l USING (client_id, customer_id)
    JOIN recurring.lowest known ON known.client_id = l.client_id AND known.customer_id = l.neighbour
    WHERE lowest.shopper_id < known.shopper_id
    GROUP BY ALL
)
SELECT DISTINCT client_id, visitor_id, shopper_id,
       count(DISTINCT customer_id) OVER shopper AS customers,
       count(DISTINCT visitor_id) OVER shopper AS visitors,
       count(DISTINCT right(visitor_id, 1) IN ('7', '8', '9', 'f')) OVER shopper = 2
           AS in_both_cohorts
FROM seats JOIN lowest USING (client_id, customer_id)
WINDOW shopper AS (PARTITION BY client_id, shopper_id)
