-- uses: top_recommendations
WITH contents AS (
    SELECT DISTINCT id, client_id, trim(token, ' ') AS token
    FROM bundle_requests, unnest(string_split(product_ids, ',')) AS listed(token)
    WHERE lower(page_type) = 'checkout_cart' AND trim(token, ' ') <> ''
), candidates AS (
    SELECT c.config_id, t.id AS request_id, r.partner_id,
           count(DISTINCT r.anchor_id) AS votes, max(r.score) AS score
    FROM contents t
    JOIN configs c USING (client_id)
    JOIN products a ON a.feed_id = c.feed_id AND a.product_id = t.token
    JOIN top_recommendations r ON r.config_id = c.config_id AND r.anchor_id = a.internal_product_id
    JOIN products p ON p.internal_product_id = r.partner_id
    WHERE NOT EXISTS (SELECT 1 FROM contents own WHERE own.id = t.id AND own.token = p.product_id)
    GROUP BY ALL
)
SELECT config_id, request_id,
       CAST(row_number() OVER (PARTITION BY config_id, request_id
                               ORDER BY votes DESC, score DESC NULLS LAST, partner_id)
            AS INTEGER) AS rank,
       partner_id, votes, score
FROM candidates
QUALIFY rank <= 5
