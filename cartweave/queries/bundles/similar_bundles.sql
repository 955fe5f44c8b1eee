-- uses: bundle_overlaps
SELECT bundle_a, bundle_b, config_id, shared / (size_a + size_b - shared) AS jaccard
FROM bundle_overlaps
WHERE bundle_a < bundle_b AND 5 * shared >= 3 * (size_a + size_b - shared)
