SELECT DISTINCT load_date, store_id, store_name, city FROM stg_stores
