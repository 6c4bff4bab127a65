SELECT DISTINCT ON (o_custkey)
       o_custkey AS customer_id, o_orderkey AS order_id, o_orderdate AS order_date,
       o_orderstatus AS order_status, o_totalprice::DECIMAL(18, 2) AS order_total_price
FROM raw_orders
WHERE o_custkey IS NOT NULL
ORDER BY o_custkey, o_orderdate DESC NULLS LAST, o_orderkey DESC
