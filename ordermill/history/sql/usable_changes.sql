-- The distinct changes that can be applied. A delete has no state.
SELECT DISTINCT
       change_id, changed_at, op, o_orderkey AS order_id, o_custkey AS customer_id,
       if(op = 'd', NULL, new_row.o_orderstatus) AS order_status,
       if(op = 'd', NULL, new_row.o_totalprice)::DECIMAL(18, 2) AS order_total_price,
       if(op = 'd', NULL, new_row.o_orderdate) AS order_date,
       if(op = 'd', NULL, new_row.o_orderpriority) AS order_priority
FROM order_cdc
WHERE op = 'd' OR (op IN ('c', 'u') AND new_row IS NOT NULL)
