WITH waits AS (
    SELECT date_trunc('quarter', o_orderdate)::DATE AS order_quarter, l_shipmode AS ship_mode,
           (l_receiptdate - o_orderdate)::INT AS waited
    FROM raw_lineitems
    JOIN (SELECT DISTINCT o_orderkey, o_orderdate FROM raw_orders) ON l_orderkey = o_orderkey
    WHERE waited IS NOT NULL
), sorted AS (
    SELECT order_quarter, ship_mode, count(*) AS line_items, list(waited ORDER BY waited) AS waits
    FROM waits
    GROUP BY ALL
)
SELECT order_quarter, ship_mode, line_items,
       waits[(50 * line_items + 99) // 100] AS p50_days,
       waits[(90 * line_items + 99) // 100] AS p90_days,
       waits[(99 * line_items + 99) // 100] AS p99_days
FROM sorted
