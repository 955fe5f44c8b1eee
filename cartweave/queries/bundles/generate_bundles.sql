-- uses: upserted_catalogs
SELECT * EXCLUDE (source) FROM upserted_catalogs WHERE source = 'staged'
