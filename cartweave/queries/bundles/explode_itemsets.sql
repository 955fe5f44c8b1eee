WITH listed AS (
    SELECT fbp_id, config_id, place, try_cast(trim(token, ' ') AS BIGINT) AS internal_product_id
    FROM itemsets, unnest(string_split(frequent_item_set, ',')) WITH ORDINALITY AS t(token, place)
    WHERE regexp_full_match(token, ' *[0-9]{1,18} *')
)
SELECT fbp_id, CAST(row_number() OVER (PARTITION BY fbp_id ORDER BY place) AS INTEGER) AS position,
       config_id, internal_product_id,
       internal_product_id IN (SELECT internal_product_id FROM products) AS in_catalog
FROM listed
