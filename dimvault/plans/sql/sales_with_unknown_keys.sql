SELECT load_date, 'customer' AS missing, customer_id AS key_value, sale_date FROM stg_sales s
WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL
                          UNION SELECT customer_id FROM dim_customers_seed WHERE customer_id IS NOT NULL)
UNION ALL
SELECT load_date, 'product', product_id, sale_date FROM stg_sales
WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL
                         UNION SELECT product_id FROM dim_products_seed WHERE product_id IS NOT NULL)
UNION ALL
SELECT load_date, 'store', store_id, sale_date FROM stg_sales
WHERE store_id IS NOT NULL
  AND store_id NOT IN (SELECT store_id FROM stg_stores WHERE store_id IS NOT NULL)
