SELECT * FROM dim_customers_seed WHERE is_current IS TRUE
