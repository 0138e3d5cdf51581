SELECT * FROM stg_stores
WHERE store_id IS NOT NULL
  AND (store_name IS NULL OR length(store_name) <= 100)
  AND (city IS NULL OR length(city) <= 100)
