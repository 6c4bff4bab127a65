-- uses: mart_revenue_by_month, incremental_mart_orders
SELECT mart_revenue_by_month.*, last_load
FROM mart_revenue_by_month
JOIN (
    SELECT order_month AS touched_month, max(last_load) AS last_load
    FROM incremental_mart_orders
    GROUP BY order_month
) ON order_month IS NOT DISTINCT FROM touched_month
