-- uses: explode_itemsets
SELECT i.fbp_id, a.internal_product_id AS anchor_id,
       5 + (SELECT max(b.purchase_count)
            FROM bundle_items own
            JOIN bundles b USING (bundle_id)
            JOIN bundle_items other USING (bundle_id)
            JOIN products p ON p.internal_product_id = other.internal_product_id
            WHERE own.internal_product_id = a.internal_product_id AND b.bundle_type_id <> 13
              AND other.internal_product_id <> own.internal_product_id) AS score
FROM itemsets i LEFT JOIN explode_itemsets a ON a.fbp_id = i.fbp_id AND a.position = 1
