SELECT 'stg_customers' AS table_name, load_date, loaded_at FROM stg_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'stg_products', load_date, loaded_at FROM stg_products WHERE product_id IS NULL
UNION ALL
SELECT 'stg_stores', load_date, CAST(NULL AS TIMESTAMPTZ) FROM stg_stores WHERE store_id IS NULL
