-- uses: version_steps
WITH movements AS (
    SELECT valid_from AS run_at, is_first,
           coalesce(order_total_price, 0) - coalesce(earlier_price, 0) AS movement,
           date_trunc('month', first_value(order_date) OVER in_time)::DATE AS order_month
    FROM version_steps
    WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
)
SELECT order_month, run_at,
       sum(if(is_first, movement, 0))::DECIMAL(18, 2) AS new_revenue,
       sum(if(is_first, 0, movement))::DECIMAL(18, 2) AS restated_revenue,
       count(*) FILTER (NOT is_first AND movement <> 0) AS restated_orders,
       (sum(sum(movement)) OVER (PARTITION BY order_month ORDER BY run_at))::DECIMAL(18, 2)
           AS closing_revenue
FROM movements
GROUP BY order_month, run_at
