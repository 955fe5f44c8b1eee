SELECT bundle_id, TIMESTAMP '2017-01-15' AS checked_at,
       CAST(DATE '2017-01-15' - CAST(last_action_date AS DATE) AS INTEGER) AS idle_days
FROM bundles
