WITH orphans (source, column_name, missing_key) AS (
    SELECT 'raw_orders', 'o_custkey', o_custkey
    FROM raw_orders ANTI JOIN raw_customers ON o_custkey = c_custkey
    UNION ALL
    SELECT 'raw_lineitems', 'l_orderkey', l_orderkey
    FROM raw_lineitems ANTI JOIN raw_orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'raw_lineitems', 'l_partkey', l_partkey
    FROM raw_lineitems ANTI JOIN raw_products ON l_partkey = p_partkey
    UNION ALL
    SELECT 'raw_lineitems', 'l_suppkey', l_suppkey
    FROM raw_lineitems ANTI JOIN raw_suppliers ON l_suppkey = s_suppkey
    UNION ALL
    SELECT 'raw_customers', 'c_nationkey', c_nationkey
    FROM raw_customers ANTI JOIN raw_nations ON c_nationkey = n_nationkey
    UNION ALL
    SELECT 'raw_suppliers', 's_nationkey', s_nationkey
    FROM raw_suppliers ANTI JOIN raw_nations ON s_nationkey = n_nationkey
    UNION ALL
    SELECT 'raw_nations', 'n_regionkey', n_regionkey
    FROM raw_nations ANTI JOIN raw_regions ON n_regionkey = r_regionkey
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
