WITH judged AS (
    SELECT c.config_id, p.internal_product_id, p.category_ids, p.feed_id = c.feed_id AS in_feed,
        CASE WHEN special_price > 0 THEN special_price ELSE coalesce(price, 0) END AS paid,
        coalesce(product_status = 1 AND client_product_status = 1 AND price > 0, false)
            AND NOT coalesce(list_contains(excluded_config_ids, c.config_id), false) AS is_sellable
    FROM configs AS c, products AS p
), unsellable AS (
    SELECT DISTINCT bundle_id, internal_product_id AS member_id, config_id, category_ids, paid
    FROM bundles
    JOIN bundle_items USING (bundle_id)
    JOIN judged USING (config_id, internal_product_id)
    WHERE status_code = 1 AND NOT is_sellable
), nearest AS (
    SELECT DISTINCT ON (bundle_id, member_id) bundle_id, member_id,
        c.internal_product_id AS substitute_id, c.paid - m.paid AS price_difference
    FROM unsellable AS m JOIN judged AS c USING (config_id)
    WHERE c.in_feed AND c.is_sellable AND list_has_any(m.category_ids, c.category_ids)
        AND NOT EXISTS (
            FROM bundle_items AS i
            WHERE i.bundle_id = m.bundle_id AND i.internal_product_id = c.internal_product_id
        )
    ORDER BY abs(price_difference), substitute_id
)
SELECT bundle_id, member_id, config_id, substitute_id, price_difference
FROM unsellable LEFT JOIN nearest USING (bundle_id, member_id)
