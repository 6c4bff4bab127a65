SELECT 'raw_orders' AS source, o_orderkey AS order_id, NULL::BIGINT AS line_number,
       count(*) AS row_count, count(DISTINCT raw_orders) AS distinct_rows
FROM raw_orders
GROUP BY o_orderkey HAVING count(*) > 1
UNION ALL
SELECT 'raw_lineitems', l_orderkey, l_linenumber, count(*), count(DISTINCT raw_lineitems)
FROM raw_lineitems
WHERE l_linenumber IS NOT NULL
GROUP BY l_orderkey, l_linenumber HAVING count(*) > 1
