WITH monthly AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, count(l_orderkey) AS line_items,
           count(*) FILTER (l_returnflag = 'R') AS returned_lines
    FROM raw_orders LEFT JOIN raw_lineitems ON l_orderkey = o_orderkey
    WHERE o_orderdate IS NOT NULL
    GROUP BY ALL
), widened AS (
    SELECT *, (sum(line_items) OVER recent)::BIGINT AS recent_lines,
           (sum(returned_lines) OVER recent)::BIGINT AS recent_returns
    FROM monthly
    WINDOW recent AS (ORDER BY order_month RANGE INTERVAL 2 MONTHS PRECEDING)
)
SELECT order_month, line_items, returned_lines,
       ((20000 * returned_lines + line_items) // greatest(2 * line_items, 1)
        * 0.0001)::DECIMAL(9, 4) AS return_rate,
       ((20000 * recent_returns + recent_lines) // greatest(2 * recent_lines, 1)
        * 0.0001)::DECIMAL(9, 4) AS trailing_return_rate
FROM widened
