-- uses: top_recommendations
SELECT config_id, p.internal_product_id, p.product_url,
       string_agg(r.product_url, ',' ORDER BY rank) AS bundle_list
FROM top_recommendations r JOIN products p ON p.internal_product_id = r.anchor_id
GROUP BY ALL
