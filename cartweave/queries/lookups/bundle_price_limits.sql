SELECT bundle_id,
       CAST(coalesce((SELECT affordability_upsell_price_limit FROM configs c
                      WHERE c.config_id = b.config_id), 0) AS DECIMAL(12, 4)) AS price_limit
FROM bundles b
