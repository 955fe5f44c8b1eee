SELECT config_id, purchase_count, bundle_id
FROM bundles
ORDER BY config_id, purchase_count DESC NULLS LAST, bundle_id
