-- Each row of the sources that have a load time, with its code if that is not a listed one.
SELECT 'raw_orders' AS source, loaded_at,
       if(o_orderstatus NOT IN ('O', 'F', 'P'), o_orderstatus, NULL) AS unlisted
FROM raw_orders
UNION ALL
SELECT 'raw_lineitems', loaded_at, if(l_returnflag NOT IN ('R', 'A', 'N'), l_returnflag, NULL)
FROM raw_lineitems
UNION ALL
SELECT 'raw_customers', loaded_at,
       if(c_mktsegment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD'),
          c_mktsegment, NULL)
FROM raw_customers
UNION ALL SELECT 'raw_products', loaded_at, NULL FROM raw_products
UNION ALL SELECT 'raw_suppliers', loaded_at, NULL FROM raw_suppliers
