-- uses: sellable_members
SELECT DISTINCT config_id, internal_product_id AS anchor_id, price
FROM sellable_members
WHERE in_feed AND product_count < 4
