-- uses: sellable_pairs
WITH trials AS (
    SELECT config_id, unnest([0, 10, 20, 50, 100]) AS price_limit FROM configs
), reach AS (
    SELECT t.config_id, t.price_limit, a.anchor_id, count(p.partner_id) AS partners
    FROM trials t
    LEFT JOIN anchor_products a USING (config_id)
    LEFT JOIN sellable_pairs p
      ON p.config_id = a.config_id AND p.anchor_id = a.anchor_id
     AND p.partner_price * 100 <= p.anchor_price * (100 + t.price_limit)
    GROUP BY ALL
)
SELECT config_id, price_limit, count(anchor_id) AS anchors,
       count(*) FILTER (partners > 0) AS covered_anchors,
       count(*) FILTER (partners >= 5) AS full_anchors,
       CAST(sum(partners) AS BIGINT) AS pairs
FROM reach
GROUP BY ALL
