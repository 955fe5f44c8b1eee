-- uses: product_impressions
WITH candidates AS (
    SELECT DISTINCT c.config_id, product_name, product_url, impression_count
    FROM configs c
    JOIN products p USING (feed_id, client_id)
    JOIN product_impressions USING (client_id, product_id),
         unnest(p.category_ids) AS listed(category)
    WHERE product_status = 1 AND client_product_status = 1 AND created_date >= DATE '2017-01-08'
      AND coalesce(list_count(excluded_config_ids), 0) = 0
      AND category IS NOT NULL AND list_contains(excluded_category_ids, category) IS NOT TRUE
      AND CASE configurable_product_bundles_allowed
              WHEN 0 THEN lower(product_type) = 'simple'
              WHEN 1 THEN lower(product_type) IN ('simple', 'configurable')
          END
      AND NOT EXISTS (SELECT 1 FROM bundles b JOIN bundle_items i USING (bundle_id)
                      WHERE b.config_id = c.config_id
                        AND i.internal_product_id = p.internal_product_id)
)
SELECT config_id,
       CAST(row_number() OVER (
           PARTITION BY config_id
           ORDER BY impression_count DESC, product_url NULLS FIRST, product_name NULLS FIRST
       ) AS INTEGER) AS rank,
       product_name, product_url, impression_count
FROM candidates
QUALIFY rank <= 100
