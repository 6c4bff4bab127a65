-- uses: orders_quarantine, accounts
WITH good_customers AS (
    FROM raw_customers
    WHERE c_name IS NOT NULL
      AND c_mktsegment IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
), passing_lines AS (
    FROM raw_lineitems
    WHERE l_linenumber IS NOT NULL AND l_extendedprice IS NOT NULL AND l_discount BETWEEN 0 AND 1
      AND coalesce(l_returnflag, 'N') IN ('R', 'A', 'N')
), good_orders AS (
    SELECT o_orderkey, o_custkey, o_totalprice, o_orderdate, count(*) AS copies
    FROM raw_orders
    WHERE o_orderkey IN (SELECT order_id FROM orders_quarantine WHERE reasons IS NULL)
      AND o_custkey IN (SELECT c_custkey FROM good_customers)
      AND o_orderkey IN (SELECT l_orderkey FROM passing_lines)
    GROUP BY ALL
), sizes (dataset, row_count, held, revenue) AS (
    SELECT 'raw_orders', count(*), (SELECT count(*) FROM raw_orders) - coalesce(sum(copies), 0),
           sum(o_totalprice)
    FROM good_orders
    UNION ALL
    SELECT 'raw_lineitems', count(*), (SELECT count(*) FROM raw_lineitems) - count(*),
           sum(l_extendedprice)
    FROM passing_lines SEMI JOIN good_orders ON l_orderkey = o_orderkey
    UNION ALL
    SELECT 'raw_customers', count(*), (SELECT count(*) FROM raw_customers) - count(*), NULL
    FROM good_customers
    UNION ALL
    SELECT 'raw_products', count(p_retailprice), count(*) - count(p_retailprice), NULL
    FROM raw_products
    UNION ALL SELECT 'raw_suppliers', count(*), 0, NULL FROM raw_suppliers
    UNION ALL SELECT 'raw_nations', count(*), 0, NULL FROM raw_nations
    UNION ALL SELECT 'raw_regions', count(*), 0, NULL FROM raw_regions
    UNION ALL SELECT 'mart_orders', count(*), NULL, sum(o_totalprice) FROM good_orders
    UNION ALL
    SELECT unnest(['mart_customers', 'mart_customers_rfm']), count(DISTINCT o_custkey), NULL,
           sum(o_totalprice)
    FROM good_orders
    UNION ALL
    SELECT 'mart_revenue_by_month',
           count(DISTINCT (date_trunc('month', o_orderdate), market_segment, region_name, nation_name)),
           NULL, sum(o_totalprice)
    FROM good_orders JOIN accounts ON o_custkey = customer_id
)
SELECT dataset, row_count, held::BIGINT AS quarantined_rows, revenue::DECIMAL(18, 2) AS revenue
FROM sizes
