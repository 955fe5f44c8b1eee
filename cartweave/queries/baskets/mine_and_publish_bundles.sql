-- uses: mine_frequent_itemsets, ../bundles/bundle_id_gaps
WITH contents AS (
    SELECT config_id, bundle_id,
           array_to_string(list_sort(list(DISTINCT internal_product_id)), ',') AS frequent_item_set
    FROM bundles JOIN bundle_items USING (bundle_id)
    WHERE internal_product_id IS NOT NULL
    GROUP BY ALL
), matched AS (
    SELECT config_id, frequent_item_set AS members, purchase_count, min(bundle_id) AS existing
    FROM mine_frequent_itemsets LEFT JOIN contents USING (config_id, frequent_item_set)
    GROUP BY ALL
), needed AS (
    SELECT count(*) FROM matched WHERE existing IS NULL
)
SELECT config_id, members, if(existing IS NULL, 'created', 'refreshed') AS action,
       coalesce(existing, (SELECT min(id) FROM bundle_id_gaps WHERE room >= (FROM needed))
                          + row_number() OVER (PARTITION BY existing ORDER BY config_id, members))
           AS bundle_id,
       purchase_count
FROM matched
