-- uses: december_orders
SELECT client_id,
       count(*) FILTER (cohort = 'treatment') AS treatment_orders,
       count(*) FILTER (cohort = 'control') AS control_orders,
       avg(order_amount) FILTER (cohort = 'treatment') AS treatment_aov,
       avg(order_amount) FILTER (cohort = 'control') AS control_aov,
       treatment_aov / nullif(control_aov, 0) - 1 AS lift,
       (treatment_aov - control_aov) / nullif(sqrt(
           var_samp(order_amount) FILTER (cohort = 'treatment') / treatment_orders
           + var_samp(order_amount) FILTER (cohort = 'control') / control_orders
       ), 0) AS welch_t
FROM december_orders
WHERE cohort IS NOT NULL AND order_amount IS NOT NULL
GROUP BY client_id
