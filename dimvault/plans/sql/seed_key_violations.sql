SELECT 'product_sk' AS rule, product_sk AS key_value, count(*) AS occurrences
FROM dim_products_seed WHERE product_sk IS NOT NULL GROUP BY product_sk HAVING count(*) > 1
UNION ALL
SELECT 'product_id', product_id, count(*) FROM dim_products_seed
WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_sk', customer_sk, count(*) FROM dim_customers_seed
WHERE customer_sk IS NOT NULL GROUP BY customer_sk HAVING count(*) > 1
UNION ALL
SELECT 'current_customer', customer_id, count(*) FROM dim_customers_seed
WHERE customer_id IS NOT NULL AND is_current IS TRUE GROUP BY customer_id HAVING count(*) > 1
