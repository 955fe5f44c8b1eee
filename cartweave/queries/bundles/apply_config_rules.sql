-- uses: explode_itemsets
SELECT *
FROM itemsets
WHERE config_id IS DISTINCT FROM 27 OR fbp_id IN (
    SELECT fbp_id
    FROM explode_itemsets LEFT JOIN products USING (internal_product_id)
    GROUP BY fbp_id
    HAVING count(DISTINCT internal_product_id) >= 2
       AND count(*) = count(*) FILTER (product_status = 1
       AND client_product_status = 1 AND price > 0
                                       AND list_contains(excluded_config_ids, 27) IS NOT TRUE)
)
