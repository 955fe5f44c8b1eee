-- uses: active_member_sets
WITH listed AS (
    SELECT bundle_id, config_id, purchase_count, len(items) AS size, unnest(items) AS item
    FROM active_member_sets
    WHERE len(items) >= 2
)
SELECT config_id, a.bundle_id AS bundle_a, b.bundle_id AS bundle_b, a.size AS size_a,
       b.size AS size_b, b.purchase_count AS count_b, count(*) AS shared
FROM listed a JOIN listed b USING (config_id, item)
GROUP BY ALL
