WITH s AS (
  SELECT DISTINCT load_date, product_id, product_name, category, price, supplier
  FROM stg_products WHERE product_id IS NOT NULL
)
SELECT s.load_date, s.product_id, s.product_name, s.category, s.price, s.supplier,
  CASE WHEN d.product_id IS NULL THEN 'new'
       WHEN lower(rtrim(coalesce(s.product_name, ''), ' ')) = lower(rtrim(coalesce(d.product_name, ''), ' '))
        AND lower(rtrim(coalesce(s.category, ''), ' ')) = lower(rtrim(coalesce(d.category, ''), ' '))
        AND lower(rtrim(coalesce(s.supplier, ''), ' ')) = lower(rtrim(coalesce(d.supplier, ''), ' '))
        AND s.price IS NOT DISTINCT FROM d.price THEN 'unchanged'
       ELSE 'changed' END AS status,
  d.product_id IS NOT NULL AND s.price IS DISTINCT FROM d.price AS price_changed
FROM s LEFT JOIN dim_products_seed d ON d.product_id = s.product_id
