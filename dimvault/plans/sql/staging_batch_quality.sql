WITH c AS (
  SELECT load_date, count(*) AS rows,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE length(full_name) > 100 OR length(city) > 100 OR length(email) > 100) AS over_width_rows
  FROM stg_customers GROUP BY load_date
), cd AS (SELECT DISTINCT load_date, customer_id, full_name, city, email FROM stg_customers),
p AS (
  SELECT load_date, count(*) AS rows,
         count(*) FILTER (WHERE product_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE length(product_name) > 100 OR length(category) > 50 OR length(brand) > 50
                          OR length(supplier) > 100) AS over_width_rows
  FROM stg_products GROUP BY load_date
), pd AS (SELECT DISTINCT load_date, product_id, product_name, category, brand, price, supplier FROM stg_products),
st AS (
  SELECT load_date, count(*) AS rows,
         count(*) FILTER (WHERE store_id IS NULL) AS null_keys,
         count(*) FILTER (WHERE length(store_name) > 100 OR length(city) > 100) AS over_width_rows
  FROM stg_stores GROUP BY load_date
), sd AS (SELECT DISTINCT load_date, store_id, store_name, city FROM stg_stores),
sa AS (
  SELECT load_date, count(*) AS rows,
         count(*) FILTER (WHERE customer_id IS NULL OR product_id IS NULL OR store_id IS NULL) AS null_keys
  FROM stg_sales GROUP BY load_date
), sad AS (SELECT DISTINCT load_date, customer_id, product_id, store_id, sale_date, quantity FROM stg_sales)
SELECT 'stg_customers' AS table_name, c.load_date, c.rows,
       c.rows - (SELECT count(*) FROM cd WHERE cd.load_date = c.load_date) AS repeated_rows, c.null_keys,
       (SELECT count(*) FROM (SELECT customer_id FROM cd WHERE cd.load_date = c.load_date AND customer_id IS NOT NULL
                              GROUP BY customer_id HAVING count(*) > 1)) AS conflicting_keys,
       c.over_width_rows
FROM c
UNION ALL
SELECT 'stg_products', p.load_date, p.rows,
       p.rows - (SELECT count(*) FROM pd WHERE pd.load_date = p.load_date), p.null_keys,
       (SELECT count(*) FROM (SELECT product_id FROM pd WHERE pd.load_date = p.load_date AND product_id IS NOT NULL
                              GROUP BY product_id HAVING count(*) > 1)),
       p.over_width_rows
FROM p
UNION ALL
SELECT 'stg_stores', st.load_date, st.rows,
       st.rows - (SELECT count(*) FROM sd WHERE sd.load_date = st.load_date), st.null_keys,
       (SELECT count(*) FROM (SELECT store_id FROM sd WHERE sd.load_date = st.load_date AND store_id IS NOT NULL
                              GROUP BY store_id HAVING count(*) > 1)),
       st.over_width_rows
FROM st
UNION ALL
SELECT 'stg_sales', sa.load_date, sa.rows,
       sa.rows - (SELECT count(*) FROM sad WHERE sad.load_date = sa.load_date), sa.null_keys, 0, 0
FROM sa
