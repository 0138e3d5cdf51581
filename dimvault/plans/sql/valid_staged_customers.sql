SELECT * FROM stg_customers
WHERE customer_id IS NOT NULL
  AND (full_name IS NULL OR length(full_name) <= 100)
  AND (city IS NULL OR length(city) <= 100)
  AND (email IS NULL OR length(email) <= 100)
