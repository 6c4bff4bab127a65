WITH newest (source, newest_loaded_at) AS (
    SELECT 'raw_orders', max(loaded_at) FROM raw_orders
    UNION ALL SELECT 'raw_lineitems', max(loaded_at) FROM raw_lineitems
    UNION ALL SELECT 'raw_customers', max(loaded_at) FROM raw_customers
    UNION ALL SELECT 'raw_products', max(loaded_at) FROM raw_products
    UNION ALL SELECT 'raw_suppliers', max(loaded_at) FROM raw_suppliers
), checked AS (
    SELECT *,
           unnest([TIMESTAMP '2025-07-01 06:00:00', TIMESTAMP '2025-07-25 06:00:00']) AS checked_at
    FROM newest
)
SELECT *,
       CASE WHEN newest_loaded_at >= checked_at - INTERVAL 7 DAYS THEN 'pass'
            WHEN newest_loaded_at >= checked_at - INTERVAL 30 DAYS THEN 'warn'
            ELSE 'error' END AS status
FROM checked
