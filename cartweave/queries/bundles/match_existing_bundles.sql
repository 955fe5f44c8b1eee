-- uses: bundle_signatures
SELECT * REPLACE (coalesce(
    (SELECT min(s.bundle_id) FROM bundle_signatures s
     WHERE s.config_id = i.config_id AND s.signature = i.frequent_item_set),
    existing_bundle_id
) AS existing_bundle_id)
FROM itemsets i
