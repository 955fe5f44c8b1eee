-- uses: cohort_requests, december_orders
WITH visitors AS (
    SELECT client_id, visitor_id, cohort, min(search_date) AS first_view
    FROM cohort_requests
    WHERE search_date >= DATE '2016-11-24' AND search_date < DATE '2017-01-01'
      AND lower(page_type) = 'catalog_product_view'
    GROUP BY ALL
), outcomes AS (
    SELECT *, EXISTS (SELECT 1 FROM december_orders o
                      WHERE o.client_id = v.client_id AND o.visitor_id = v.visitor_id
                        AND o.order_time >= v.first_view) AS bought
    FROM visitors v
)
SELECT client_id,
       count(*) FILTER (cohort = 'treatment') AS treatment_visitors,
       count(*) FILTER (cohort = 'treatment' AND bought) AS treatment_buyers,
       count(*) FILTER (cohort = 'control') AS control_visitors,
       count(*) FILTER (cohort = 'control' AND bought) AS control_buyers,
       CASE WHEN treatment_visitors > 0 AND control_visitors > 0 AND count(DISTINCT bought) = 2 THEN
           (treatment_buyers / treatment_visitors - control_buyers / control_visitors)
           / sqrt(var_pop(CAST(bought AS INTEGER))
               * (1 / treatment_visitors + 1 / control_visitors))
       END AS z_score
FROM outcomes
GROUP BY client_id
