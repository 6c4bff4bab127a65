-- uses: landed_rows, dq_volume, dq_null_rate_trend
WITH ages AS (
    SELECT load_date, name, load_date + INTERVAL 6 HOURS AS checked_at, max(loaded_at) AS newest
    FROM dq_volume
    CROSS JOIN unnest(['raw_orders', 'raw_lineitems', 'raw_customers', 'raw_products',
                       'raw_suppliers']) AS sources (name)
    LEFT JOIN landed_rows ON source = name AND loaded_at <= load_date + INTERVAL 6 HOURS
    GROUP BY ALL
), findings (monitor, subject, finding, found_on) AS (
    SELECT 'freshness', name, if(newest >= checked_at - INTERVAL 30 DAYS, 'warn', 'error'), load_date
    FROM ages WHERE newest IS NULL OR newest < checked_at - INTERVAL 7 DAYS
    UNION SELECT 'volume', 'order_extracts', status, load_date FROM dq_volume WHERE status <> 'ok'
    UNION SELECT 'null_rate', column_name, 'rising', run_at::DATE FROM dq_null_rate_trend WHERE rising
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY monitor, subject, finding ORDER BY found_on) AS n
    FROM findings
)
SELECT monitor, subject, finding, min(found_on) AS opened_on, count(*)::INT AS days,
       nullif(max(found_on), (SELECT max(load_date) FROM dq_volume)) + 1 AS ended_on
FROM numbered
GROUP BY monitor, subject, finding, found_on - n::INT
