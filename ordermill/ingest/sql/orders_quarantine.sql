SELECT o_orderkey AS order_id, count(*) AS copies, reasons,
       if(reasons IS NULL, 'clean', 'quarantine') AS destination
FROM (
    SELECT o_orderkey,
           nullif(concat_ws(',',
               if(o_custkey IS NULL, 'null_customer', NULL),
               if(o_custkey IS NOT NULL AND c_custkey IS NULL, 'unknown_customer', NULL),
               if(o_orderstatus IS NULL, 'null_status', NULL),
               if(o_orderstatus NOT IN ('O', 'F', 'P'), 'bad_status', NULL),
               if(o_totalprice IS NULL, 'null_price', NULL),
               if(o_orderdate IS NULL, 'null_date', NULL)), '') AS reasons
    FROM raw_orders LEFT JOIN raw_customers ON o_custkey = c_custkey
)
GROUP BY o_orderkey, reasons
