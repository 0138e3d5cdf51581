SELECT product_id, min(load_date) AS first_load_date, count(DISTINCT load_date) AS batches
FROM stg_products s
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products_seed d WHERE d.product_id = s.product_id)
GROUP BY product_id
