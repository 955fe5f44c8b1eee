-- uses: daily_treatment_report, daily_control_report
WITH nets AS (
    SELECT 'treatment' AS cohort, config_id, order_date, no_of_transactions AS n,
           total_order_amount - bundle_discount_amount - other_discount_amount AS net
    FROM daily_treatment_report
    UNION ALL
    SELECT 'control', config_id, order_date, no_of_transactions,
           total_order_amount - other_discount_amount
    FROM daily_control_report
), averages AS (
    SELECT *, sign(net) * ((CAST(abs(net) * 20000 AS HUGEINT) + n) // nullif(2 * n, 0)) AS units,
           CAST(CAST(units AS DECIMAL(28, 0)) * 0.0001 AS DECIMAL(28, 4)) AS aov
    FROM nets
)
SELECT config_id, order_date,
       max(n) FILTER (cohort = 'treatment') AS treatment_transactions,
       max(aov) FILTER (cohort = 'treatment') AS treatment_net_aov,
       max(n) FILTER (cohort = 'control') AS control_transactions,
       max(aov) FILTER (cohort = 'control') AS control_net_aov
FROM averages
GROUP BY ALL
