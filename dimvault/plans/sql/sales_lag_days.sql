SELECT load_date, CAST(load_date - sale_date AS INTEGER) AS lag_days, count(*) AS rows
FROM stg_sales GROUP BY ALL
