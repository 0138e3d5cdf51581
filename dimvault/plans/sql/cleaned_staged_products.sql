SELECT load_date, product_id,
       nullif(trim(product_name, ' '), '') AS product_name,
       nullif(trim(category, ' '), '') AS category,
       nullif(trim(brand, ' '), '') AS brand,
       price,
       nullif(trim(supplier, ' '), '') AS supplier
FROM stg_products
