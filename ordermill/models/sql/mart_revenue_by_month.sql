-- uses: mart_orders
WITH totals AS (
    SELECT order_month, order_year, market_segment, region_name, nation_name,
           count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS active_customers,
           sum(order_total_price)::DECIMAL(18, 2) AS gross_revenue,
           sum(total_net_amount)::DECIMAL(18, 2) AS net_revenue,
           sum(total_net_amount_with_tax)::DECIMAL(18, 2) AS net_revenue_with_tax,
           sum(order_total_price)::DOUBLE / count(order_total_price) AS avg_order_value,
           sum(line_item_count)::BIGINT AS total_line_items,
           sum(returned_line_count)::BIGINT AS total_returns,
           sum(late_delivery_count)::BIGINT AS total_late_deliveries
    FROM mart_orders
    GROUP BY ALL
)
SELECT *,
       coalesce((20000 * total_returns + total_line_items) // (2 * total_line_items) * 0.0001,
                0)::DECIMAL(9, 4) AS overall_return_rate,
       coalesce((20000 * total_late_deliveries + total_line_items) // (2 * total_line_items)
                * 0.0001, 0)::DECIMAL(9, 4) AS late_delivery_rate
FROM totals
