WITH discounted AS (
    SELECT *, l_extendedprice::DECIMAL(20, 2) * (1 - l_discount) AS exact_net FROM raw_lineitems
)
SELECT l_orderkey AS order_id, l_partkey AS part_id, l_suppkey AS supplier_id,
       l_linenumber AS line_number, l_quantity AS quantity, l_extendedprice AS gross_amount,
       l_discount AS discount_rate, l_tax AS tax_rate,
       TRY_CAST(round(exact_net, 2) AS DECIMAL(18, 2)) AS net_amount,
       TRY_CAST(round(exact_net * (1 + l_tax), 2) AS DECIMAL(18, 2)) AS net_amount_with_tax,
       l_returnflag AS return_flag, l_linestatus AS line_status,
       l_shipdate AS ship_date, l_commitdate AS commit_date, l_receiptdate AS receipt_date,
       (l_receiptdate - l_shipdate)::INT AS days_to_receive,
       (l_receiptdate - l_commitdate)::INT AS days_late,
       l_shipinstruct AS ship_instructions, l_shipmode AS ship_mode, l_comment AS line_comment
FROM discounted
