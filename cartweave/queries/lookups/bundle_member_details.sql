SELECT DISTINCT config_id, bundle_id, internal_product_id, product_name,
       CAST(if(special_price > 0, special_price, coalesce(price, 0)) AS DECIMAL(12, 4)) AS price
FROM bundles JOIN bundle_items USING (bundle_id) JOIN products USING (internal_product_id)
