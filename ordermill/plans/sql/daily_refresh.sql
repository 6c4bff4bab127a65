-- uses: dq_suite, source_freshness, customer_totals, mart_revenue_by_month, orders_snapshot
WITH sizes (model, row_count) AS (
    SELECT unnest(['stg_orders', 'mart_orders']), count(*) FROM raw_orders
    UNION ALL SELECT 'stg_lineitems', count(*) FROM raw_lineitems
    UNION ALL SELECT 'stg_customers', count(*) FROM raw_customers
    UNION ALL SELECT 'stg_parts', count(*) FROM raw_products
    UNION ALL SELECT 'stg_suppliers', count(*) FROM raw_suppliers
    UNION ALL SELECT 'stg_nations', count(*) FROM raw_nations
    UNION ALL SELECT 'stg_regions', count(*) FROM raw_regions
    UNION ALL SELECT unnest(['mart_customers', 'mart_customers_rfm']), count(*) FROM customer_totals
    UNION ALL SELECT 'mart_revenue_by_month', count(*) FROM mart_revenue_by_month
    UNION ALL SELECT 'mart_orders_history', count(*) FROM orders_snapshot
)
SELECT model, row_count, count(status)::INT AS checks,
       (count(*) FILTER (status = 'fail'))::INT AS failed_checks
FROM sizes LEFT JOIN dq_suite USING (model)
WHERE 'error' NOT IN (
    SELECT status FROM source_freshness WHERE checked_at = TIMESTAMP '2025-07-01 06:00:00'
)
GROUP BY ALL
