SELECT * FROM bundles
