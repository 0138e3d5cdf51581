WITH c AS (SELECT DISTINCT load_date, customer_id, full_name, city, email FROM stg_customers),
     p AS (SELECT DISTINCT load_date, product_id, product_name, category, brand, price, supplier FROM stg_products),
     s AS (SELECT DISTINCT load_date, store_id, store_name, city FROM stg_stores)
SELECT 'stg_customers' AS table_name, load_date, customer_id AS business_key, count(*) AS distinct_rows
FROM c WHERE customer_id IS NOT NULL GROUP BY load_date, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_products', load_date, product_id, count(*)
FROM p WHERE product_id IS NOT NULL GROUP BY load_date, product_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_stores', load_date, store_id, count(*)
FROM s WHERE store_id IS NOT NULL GROUP BY load_date, store_id HAVING count(*) > 1
