WITH widths(table_name, column_name, width) AS (
  VALUES ('stg_customers', 'full_name', 100), ('stg_customers', 'city', 100), ('stg_customers', 'email', 100),
         ('stg_products', 'product_name', 100), ('stg_products', 'category', 50), ('stg_products', 'brand', 50),
         ('stg_products', 'supplier', 100), ('stg_stores', 'store_name', 100), ('stg_stores', 'city', 100)
), vals AS (
  SELECT 'stg_customers' AS table_name, 'full_name' AS column_name, full_name AS v FROM stg_customers
  UNION ALL SELECT 'stg_customers', 'city', city FROM stg_customers
  UNION ALL SELECT 'stg_customers', 'email', email FROM stg_customers
  UNION ALL SELECT 'stg_products', 'product_name', product_name FROM stg_products
  UNION ALL SELECT 'stg_products', 'category', category FROM stg_products
  UNION ALL SELECT 'stg_products', 'brand', brand FROM stg_products
  UNION ALL SELECT 'stg_products', 'supplier', supplier FROM stg_products
  UNION ALL SELECT 'stg_stores', 'store_name', store_name FROM stg_stores
  UNION ALL SELECT 'stg_stores', 'city', city FROM stg_stores
), top_price AS (
  SELECT product_id, max(price) AS p FROM stg_products WHERE price IS NOT NULL GROUP BY product_id
)
SELECT v.table_name, v.column_name, count(*) AS violations, CAST(max(length(v.v)) AS INTEGER) AS max_length
FROM vals v JOIN widths w USING (table_name, column_name)
WHERE length(v.v) > w.width
GROUP BY v.table_name, v.column_name
UNION ALL
SELECT 'stg_sales', 'total_amount', count(*), CAST(NULL AS INTEGER)
FROM stg_sales s JOIN top_price t USING (product_id)
WHERE abs(CAST(s.quantity AS DECIMAL(10, 0)) * t.p) >= 100000000
HAVING count(*) > 0
