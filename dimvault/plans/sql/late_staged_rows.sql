WITH rows AS (
  SELECT 'stg_customers' AS table_name, load_date, loaded_at FROM stg_customers
  UNION ALL SELECT 'stg_products', load_date, loaded_at FROM stg_products
  UNION ALL SELECT 'stg_sales', load_date, loaded_at FROM stg_sales
), dates AS (
  SELECT table_name, load_date, lead(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS next_date
  FROM (SELECT DISTINCT table_name, load_date FROM rows WHERE load_date IS NOT NULL)
)
SELECT r.table_name, r.load_date, count(*) AS late_rows,
       max(CAST(CAST(timezone('UTC', r.loaded_at) AS DATE) - r.load_date AS INTEGER)) AS max_delay_days
FROM rows r JOIN dates d USING (table_name, load_date)
WHERE d.next_date IS NOT NULL AND timezone('UTC', r.loaded_at) >= CAST(d.next_date AS TIMESTAMP)
GROUP BY r.table_name, r.load_date
