-- uses: order_line_summary
WITH judged AS (
    SELECT coalesce(o_orderkey, order_id) AS order_id, o_totalprice::DECIMAL(18, 2) AS header_total,
           total_net_amount_with_tax AS lines_total, coalesce(line_item_count, 0) AS line_count,
           (header_total - lines_total)::DECIMAL(18, 2) AS difference,
           CASE WHEN o_orderkey IS NULL THEN 'no_header'
                WHEN line_count = 0 THEN 'no_lines'
                WHEN difference IS NULL THEN 'not_comparable'
                WHEN difference <> 0 THEN 'mismatch' END AS finding
    FROM (SELECT DISTINCT o_orderkey, o_totalprice FROM raw_orders)
    FULL JOIN order_line_summary ON order_id = o_orderkey
)
SELECT * FROM judged WHERE finding IS NOT NULL
