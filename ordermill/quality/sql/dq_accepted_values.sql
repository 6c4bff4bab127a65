WITH unlisted (source, column_name, value, loaded_at) AS (
    SELECT 'raw_orders', 'o_orderstatus', o_orderstatus, loaded_at
    FROM raw_orders WHERE o_orderstatus NOT IN ('O', 'F', 'P')
    UNION ALL
    SELECT 'raw_lineitems', 'l_returnflag', l_returnflag, loaded_at
    FROM raw_lineitems WHERE l_returnflag NOT IN ('R', 'A', 'N')
    UNION ALL
    SELECT 'raw_customers', 'c_mktsegment', c_mktsegment, loaded_at
    FROM raw_customers
    WHERE c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
)
SELECT source, column_name, value, count(*) AS row_count,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM unlisted
GROUP BY ALL
