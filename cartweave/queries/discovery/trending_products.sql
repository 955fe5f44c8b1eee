WITH weekly AS (
    SELECT client_id, CAST(date_trunc('week', search_date) AS DATE) AS week_start,
           product_ids AS product_id, count(*) AS view_count
    FROM bundle_requests
    WHERE lower(page_type) = 'catalog_product_view' AND product_ids <> ''
      AND client_id IS NOT NULL AND search_date IS NOT NULL
    GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.view_count, 0) AS previous_count, w.view_count - previous_count AS gain
    FROM weekly w
    LEFT JOIN weekly p
      ON p.client_id = w.client_id AND p.product_id = w.product_id
     AND p.week_start = w.week_start - 7
)
SELECT client_id, week_start,
       CAST(row_number() OVER (PARTITION BY client_id, week_start ORDER BY gain DESC, product_id)
            AS INTEGER) AS rank,
       product_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 20
