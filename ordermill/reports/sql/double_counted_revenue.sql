WITH orders AS (
    SELECT *, row_number() OVER (PARTITION BY o_orderkey) > 1 AS is_copy FROM raw_orders
)
SELECT date_trunc('month', o_orderdate)::DATE AS order_month,
       count(*) FILTER (is_copy) AS extra_rows,
       coalesce(sum(o_totalprice), 0)::DECIMAL(18, 2) AS gross_revenue,
       coalesce(sum(o_totalprice) FILTER (is_copy), 0)::DECIMAL(18, 2) AS double_counted,
       if(gross_revenue = 0, 0, double_counted / gross_revenue) AS double_counted_share
FROM orders
GROUP BY order_month
