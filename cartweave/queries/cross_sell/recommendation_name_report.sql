-- uses: top_recommendations
SELECT config_id, p.product_id, min(p.product_sku) AS product_sku, p.product_name, p.product_url,
       string_agg(r.product_name, ',' ORDER BY anchor_id, rank) AS bundle_list
FROM top_recommendations r JOIN products p ON p.internal_product_id = r.anchor_id
GROUP BY ALL
