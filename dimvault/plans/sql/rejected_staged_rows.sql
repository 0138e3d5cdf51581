SELECT 'stg_customers' AS table_name, load_date, customer_id AS business_key, rule FROM (
  SELECT load_date, customer_id, unnest(list_filter([
    CASE WHEN customer_id IS NULL THEN 'null_key' END,
    CASE WHEN length(full_name) > 100 THEN 'too_long:full_name' END,
    CASE WHEN length(city) > 100 THEN 'too_long:city' END,
    CASE WHEN length(email) > 100 THEN 'too_long:email' END], lambda x: x IS NOT NULL)) AS rule
  FROM stg_customers)
UNION ALL
SELECT 'stg_products', load_date, product_id, rule FROM (
  SELECT load_date, product_id, unnest(list_filter([
    CASE WHEN product_id IS NULL THEN 'null_key' END,
    CASE WHEN length(product_name) > 100 THEN 'too_long:product_name' END,
    CASE WHEN length(category) > 50 THEN 'too_long:category' END,
    CASE WHEN length(brand) > 50 THEN 'too_long:brand' END,
    CASE WHEN length(supplier) > 100 THEN 'too_long:supplier' END], lambda x: x IS NOT NULL)) AS rule
  FROM stg_products)
UNION ALL
SELECT 'stg_stores', load_date, store_id, rule FROM (
  SELECT load_date, store_id, unnest(list_filter([
    CASE WHEN store_id IS NULL THEN 'null_key' END,
    CASE WHEN length(store_name) > 100 THEN 'too_long:store_name' END,
    CASE WHEN length(city) > 100 THEN 'too_long:city' END], lambda x: x IS NOT NULL)) AS rule
  FROM stg_stores)
