SELECT load_date, customer_id,
       nullif(trim(full_name, ' '), '') AS full_name,
       nullif(trim(city, ' '), '') AS city,
       nullif(trim(email, ' '), '') AS email
FROM stg_customers
