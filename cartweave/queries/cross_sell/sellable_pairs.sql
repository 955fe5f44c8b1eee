-- uses: anchor_products
SELECT a.config_id, a.anchor_id, other.internal_product_id AS partner_id,
       a.price AS anchor_price, other.price AS partner_price,
       count(DISTINCT own.bundle_id) AS shared_bundles,
       max(own.purchase_count) AS best_purchase_count, own.price_limit
FROM anchor_products a
JOIN sellable_members own ON own.config_id = a.config_id AND own.internal_product_id = a.anchor_id
JOIN sellable_members other
  ON other.bundle_id = own.bundle_id AND other.internal_product_id <> a.anchor_id
GROUP BY ALL
