-- uses: generate_bundles
SELECT * EXCLUDE (action, origin_id, members) FROM generate_bundles WHERE action <> 'created'
