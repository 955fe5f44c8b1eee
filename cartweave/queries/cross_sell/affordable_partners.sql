-- uses: sellable_pairs
SELECT * EXCLUDE (price_limit)
FROM sellable_pairs
WHERE partner_price * 100 <= CAST(anchor_price AS DECIMAL(20, 4)) * (100 + price_limit)
