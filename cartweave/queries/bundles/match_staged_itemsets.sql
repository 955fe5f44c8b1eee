-- uses: prune_itemsets, match_existing_bundles
SELECT * FROM match_existing_bundles WHERE fbp_id IN (SELECT fbp_id FROM prune_itemsets)
