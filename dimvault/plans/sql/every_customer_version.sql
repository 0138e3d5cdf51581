SELECT * FROM dim_customers_seed
