SELECT *
FROM itemsets
WHERE (purchase_count < 2) IS NOT TRUE AND (config_id = 17 AND item_count > 2) IS NOT TRUE
