SELECT fbp_id, CAST(strpos(frequent_item_set, ',') AS INTEGER) AS first_comma,
       string_split(frequent_item_set, ',')[1] AS leading_token
FROM itemsets
