-- uses: stg_orders, stg_lineitems, stg_customers, stg_parts
WITH primary_keys (model, column_name, id) AS (
    SELECT 'stg_orders', 'order_id', o_orderkey FROM raw_orders
    UNION ALL SELECT 'stg_customers', 'customer_id', c_custkey FROM raw_customers
    UNION ALL SELECT 'stg_parts', 'part_id', p_partkey FROM raw_products
    UNION ALL SELECT 'stg_suppliers', 'supplier_id', s_suppkey FROM raw_suppliers
    UNION ALL SELECT 'stg_nations', 'nation_id', n_nationkey FROM raw_nations
    UNION ALL SELECT 'stg_regions', 'region_id', r_regionkey FROM raw_regions
), key_counts AS (
    SELECT *
    FROM (VALUES ('stg_orders', 'order_id'), ('stg_customers', 'customer_id'),
                 ('stg_parts', 'part_id'), ('stg_suppliers', 'supplier_id'),
                 ('stg_nations', 'nation_id'), ('stg_regions', 'region_id')
         ) AS declared (model, column_name)
    NATURAL LEFT JOIN (SELECT *, count(*) AS n FROM primary_keys GROUP BY ALL)
), results (model, column_name, failures, check_type) AS (
    SELECT model, column_name, count(id) FILTER (n > 1), 'unique' FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT model, column_name, coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT, 'not_null'
    FROM key_counts GROUP BY ALL
    UNION ALL
    SELECT 'stg_orders', *, 'not_null' FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(customer_id|order_(status|total_price|date))$'))
        FROM stg_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_lineitems', *, 'not_null' FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(order_id|line_number|gross_amount|discount_rate)$'))
        FROM stg_lineitems) ON COLUMNS(*))
    UNION ALL
    SELECT 'stg_customers', 'market_segment', count(*), 'not_null'
    FROM stg_customers WHERE market_segment IS NULL
    UNION ALL
    SELECT 'stg_parts', 'retail_price', count(*), 'not_null'
    FROM stg_parts WHERE retail_price IS NULL
    UNION ALL
    SELECT 'stg_orders', 'order_status', count(DISTINCT order_status), 'accepted_values'
    FROM stg_orders WHERE order_status NOT IN ('O', 'F', 'P')
    UNION ALL
    SELECT 'stg_lineitems', 'return_flag', count(DISTINCT return_flag), 'accepted_values'
    FROM stg_lineitems WHERE return_flag NOT IN ('R', 'A', 'N')
    UNION ALL
    SELECT 'stg_customers', 'market_segment', count(DISTINCT market_segment), 'accepted_values'
    FROM stg_customers
    WHERE market_segment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
    UNION ALL
    SELECT 'stg_lineitems', 'discount_rate', count(*), 'accepted_range'
    FROM stg_lineitems WHERE discount_rate NOT BETWEEN 0 AND 1
    UNION ALL
    SELECT 'stg_orders', 'customer_id', count(customer_id), 'relationships'
    FROM stg_orders ANTI JOIN stg_customers USING (customer_id)
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status FROM results
