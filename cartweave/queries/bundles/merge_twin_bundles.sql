-- uses: active_member_sets
SELECT bundle_id, config_id, min(bundle_id) OVER twins AS survivor_id,
       if(bundle_id = survivor_id, 1, 0) AS status_code,
       if(bundle_id = survivor_id, max(purchase_count) OVER twins, purchase_count) AS purchase_count
FROM active_member_sets
WINDOW twins AS (PARTITION BY config_id, items)
QUALIFY count(*) OVER twins > 1
