-- Amounts go through text, so that they round from their shortest decimal form.
WITH lines AS (
    SELECT l_orderkey, count(*) AS items, count(*) FILTER (l_returnflag = 'R') AS returned,
           sum(TRY_CAST(round(
               TRY_CAST(l_extendedprice::VARCHAR AS DECIMAL(12, 2))::DECIMAL(20, 2)
               * (1 - TRY_CAST(l_discount::VARCHAR AS DECIMAL(12, 2))), 2
           ) AS DECIMAL(18, 2))) AS net
    FROM lineitem
    GROUP BY l_orderkey
), totals AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, c_mktsegment AS market_segment,
           r_name AS region_name, n_name AS nation_name,
           count(*) AS order_count, count(DISTINCT o_custkey) AS active_customers,
           sum(TRY_CAST(o_totalprice::VARCHAR AS DECIMAL(12, 2)))::DECIMAL(18, 2) AS gross_revenue,
           sum(net)::DECIMAL(18, 2) AS net_revenue,
           sum(items)::BIGINT AS total_line_items, sum(returned)::BIGINT AS total_returns
    FROM orders
    LEFT JOIN lines ON o_orderkey = l_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
    GROUP BY ALL
)
SELECT *,
       coalesce((20000 * total_returns + total_line_items) // (2 * total_line_items) * 0.0001,
                0)::DECIMAL(9, 4) AS overall_return_rate
FROM totals
