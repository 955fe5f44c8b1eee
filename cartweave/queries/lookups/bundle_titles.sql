-- uses: bundle_member_details
SELECT bundle_id, string_agg(product_name, ',' ORDER BY internal_product_id) AS title
FROM bundle_member_details
GROUP BY ALL
