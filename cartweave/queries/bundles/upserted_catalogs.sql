-- uses: match_staged_itemsets, score_itemsets, bundle_id_gaps
-- The bundles after generation, once from the itemsets as staged and once from the matched ones.
WITH scored AS (
    SELECT *, (score > 0 AND existing_bundle_id > 0) IS TRUE AS refreshes
    FROM (SELECT 'staged' AS source, * FROM itemsets
          UNION ALL
          SELECT 'matched', * FROM match_staged_itemsets)
    JOIN score_itemsets USING (fbp_id)
    WHERE config_id IS NOT NULL
), refreshed AS (
    SELECT source, config_id, existing_bundle_id AS bundle_id, max(score) AS score
    FROM scored
    WHERE refreshes
    GROUP BY ALL
)
SELECT source, if(score IS NULL, 'kept', 'refreshed') AS action, bundle_id AS origin_id, bundle_id,
       config_id, if(score IS NULL, bundle_type_id, 5) AS bundle_type_id, product_count,
       coalesce(score, purchase_count) AS purchase_count,
       if(score IS NULL, status_code, 1) AS status_code,
       if(score IS NULL, last_action_date, TIMESTAMP '2017-01-15') AS last_action_date,
       coalesce(signature, '') AS members
FROM (SELECT *, unnest(['staged', 'matched']) AS source FROM bundles)
LEFT JOIN refreshed USING (source, config_id, bundle_id)
LEFT JOIN bundle_signatures USING (config_id, bundle_id)
UNION ALL
SELECT source, 'created', fbp_id,
       (SELECT min(id) FROM bundle_id_gaps WHERE room >= s.needed)
           + row_number() OVER (PARTITION BY source ORDER BY fbp_id),
       config_id, 5, item_count, score, 1, NULL,
       (SELECT coalesce(string_agg(internal_product_id, ',' ORDER BY internal_product_id), '')
        FROM explode_itemsets e WHERE e.fbp_id = s.fbp_id)
FROM (SELECT *, count(*) OVER (PARTITION BY source) AS needed FROM scored WHERE NOT refreshes) s
