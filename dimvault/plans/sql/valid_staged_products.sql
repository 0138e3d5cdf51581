SELECT * FROM stg_products
WHERE product_id IS NOT NULL
  AND (product_name IS NULL OR length(product_name) <= 100)
  AND (category IS NULL OR length(category) <= 50)
  AND (brand IS NULL OR length(brand) <= 50)
  AND (supplier IS NULL OR length(supplier) <= 100)
