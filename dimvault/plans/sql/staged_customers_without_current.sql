SELECT s.customer_id,
       EXISTS (SELECT 1 FROM dim_customers_seed d WHERE d.customer_id = s.customer_id) AS has_history,
       min(s.load_date) AS first_load_date
FROM stg_customers s
WHERE s.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_customers_seed d WHERE d.customer_id = s.customer_id AND d.is_current IS TRUE)
GROUP BY s.customer_id
