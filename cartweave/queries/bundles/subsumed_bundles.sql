-- uses: bundle_overlaps
SELECT bundle_a AS bundle_id, config_id, count(*) AS superset_count,
       first(bundle_b ORDER BY count_b DESC NULLS LAST, bundle_b) AS best_superset_id
FROM bundle_overlaps
WHERE shared = size_a AND size_b > size_a
GROUP BY ALL
