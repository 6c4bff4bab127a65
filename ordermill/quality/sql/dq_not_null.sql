WITH gaps (source, record_id, line_number, loaded_at, column_names) AS (
    SELECT 'raw_orders', o_orderkey, NULL::BIGINT, loaded_at,
           [if(o_custkey IS NULL, 'o_custkey', NULL),
            if(o_orderstatus IS NULL, 'o_orderstatus', NULL),
            if(o_totalprice IS NULL, 'o_totalprice', NULL),
            if(o_orderdate IS NULL, 'o_orderdate', NULL)]
    FROM raw_orders
    UNION ALL
    SELECT 'raw_lineitems', l_orderkey, l_linenumber, loaded_at,
           [if(l_linenumber IS NULL, 'l_linenumber', NULL),
            if(l_extendedprice IS NULL, 'l_extendedprice', NULL),
            if(l_discount IS NULL, 'l_discount', NULL)]
    FROM raw_lineitems
    UNION ALL
    SELECT 'raw_customers', c_custkey, NULL, loaded_at, ['c_mktsegment']
    FROM raw_customers WHERE c_mktsegment IS NULL
    UNION ALL
    SELECT 'raw_products', p_partkey, NULL, loaded_at, ['p_retailprice']
    FROM raw_products WHERE p_retailprice IS NULL
)
SELECT *
FROM (SELECT * EXCLUDE (column_names), unnest(column_names) AS column_name FROM gaps)
WHERE column_name IS NOT NULL
