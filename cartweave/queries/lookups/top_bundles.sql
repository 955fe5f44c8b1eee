SELECT config_id,
       CAST(row_number() OVER (PARTITION BY config_id
                               ORDER BY purchase_count DESC NULLS LAST, bundle_id) AS INTEGER)
                                   AS rank,
       bundle_id, purchase_count
FROM bundles
WHERE status_code = 1
QUALIFY rank <= 5
