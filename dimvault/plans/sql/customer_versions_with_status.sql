SELECT *, CASE WHEN is_current IS TRUE THEN 'Current' ELSE 'Historical' END AS status FROM dim_customers_seed
