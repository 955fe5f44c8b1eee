-- uses: affordable_partners
WITH listings AS (
    SELECT config_id, anchor_id, min(partner_id) AS partner_id, product_url, product_name,
           max(best_purchase_count) AS score
    FROM affordable_partners JOIN products ON internal_product_id = partner_id
    GROUP BY ALL
)
SELECT config_id, anchor_id,
       CAST(row_number() OVER (PARTITION BY config_id, anchor_id
                               ORDER BY score DESC NULLS LAST, partner_id) AS INTEGER) AS rank,
       partner_id, product_url, product_name, score
FROM listings
QUALIFY rank <= 5
