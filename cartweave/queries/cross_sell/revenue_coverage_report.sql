-- uses: product_revenue, top_recommendations
SELECT v.config_id, internal_product_id,
       row_number() OVER (PARTITION BY v.config_id
                          ORDER BY revenue DESC NULLS LAST, internal_product_id) AS revenue_rank,
       p.product_id, p.product_name, p.product_url, revenue,
       (SELECT string_agg(r.product_name, ',' ORDER BY rank)
        FROM top_recommendations r
        WHERE r.config_id = v.config_id AND r.anchor_id = p.internal_product_id) AS bundle_list
FROM product_revenue v JOIN products p USING (internal_product_id)
