SELECT l_orderkey AS order_id, l_linenumber AS line_number, l_extendedprice AS gross_amount,
       l_discount AS discount_rate, if(l_discount < 0, 'below', 'above') AS side
FROM raw_lineitems
WHERE l_discount < 0 OR l_discount > 1
