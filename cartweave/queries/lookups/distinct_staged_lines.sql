SELECT DISTINCT * FROM staged_items
