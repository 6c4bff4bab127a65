WITH orders AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, o_totalprice, loaded_at,
           loaded_at >= order_month + INTERVAL 1 MONTH + INTERVAL 3 DAYS AS is_late
    FROM raw_orders
    WHERE o_orderdate IS NOT NULL
)
SELECT order_month, count(*) AS orders, count(*) FILTER (is_late) AS late_orders,
       coalesce(sum(o_totalprice), 0)::DECIMAL(18, 2) AS gross_revenue,
       coalesce(sum(o_totalprice) FILTER (is_late), 0)::DECIMAL(18, 2) AS late_revenue,
       max(loaded_at) AS last_loaded_at,
       if(gross_revenue = 0, 0, late_revenue / gross_revenue) AS late_share
FROM orders
GROUP BY order_month
