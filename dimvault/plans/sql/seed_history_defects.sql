WITH v AS (SELECT * FROM dim_customers_seed WHERE customer_id IS NOT NULL),
k AS (
  SELECT customer_id, count(*) AS rows,
         count(*) FILTER (WHERE is_current IS TRUE) AS cur,
         bool_or(end_date < start_date) AS inverted,
         bool_or(is_current IS NULL) AS null_flag,
         bool_or(end_date = DATE '9999-12-31' AND is_current IS FALSE) AS open_not_current
  FROM v GROUP BY customer_id
), o AS (
  SELECT DISTINCT a.customer_id FROM v a JOIN v b
    ON a.customer_id = b.customer_id AND a.customer_sk <> b.customer_sk
   AND a.end_date >= a.start_date AND b.end_date >= b.start_date
   AND a.start_date <= b.end_date AND b.start_date <= a.end_date
)
SELECT customer_id, 'no_current' AS issue, rows FROM k WHERE cur = 0
UNION ALL SELECT customer_id, 'many_current', rows FROM k WHERE cur >= 2
UNION ALL SELECT customer_id, 'inverted', rows FROM k WHERE inverted
UNION ALL SELECT k.customer_id, 'overlap', rows FROM k JOIN o USING (customer_id)
UNION ALL SELECT customer_id, 'null_flag', rows FROM k WHERE null_flag
UNION ALL SELECT customer_id, 'open_not_current', rows FROM k WHERE open_not_current
