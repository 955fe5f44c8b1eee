-- uses: bundle_member_details
SELECT bundle_id, internal_product_id, price,
       first(internal_product_id) OVER cheapest AS entry_id,
       first(price) OVER cheapest AS entry_price
FROM bundle_member_details
WINDOW cheapest AS (PARTITION BY bundle_id ORDER BY price, internal_product_id)
QUALIFY price > entry_price
