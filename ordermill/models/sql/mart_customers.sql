-- uses: mart_orders, customer_totals, accounts
WITH habits AS (
    SELECT customer_id,
           sum(order_total_price)::DOUBLE / count(order_total_price) AS avg_order_value,
           min(order_date) AS first_order_date,
           sum(line_item_count)::BIGINT AS total_line_items,
           sum(returned_line_count)::BIGINT AS total_returned_lines,
           sum(late_delivery_count)::BIGINT AS total_late_deliveries,
           count(*) FILTER (order_status = 'O') AS open_orders,
           count(*) FILTER (order_status = 'F') AS fulfilled_orders,
           (sum(return_rate) * 10000)::BIGINT AS basis_points,
           sum(days_to_first_shipment)::BIGINT AS waited,
           count(days_to_first_shipment) AS shipped
    FROM mart_orders
    GROUP BY customer_id
)
SELECT * EXCLUDE (basis_points, waited, shipped),
       (last_order_date - first_order_date)::INT AS customer_tenure_days,
       ((2 * basis_points + total_orders) // (2 * total_orders) * 0.0001)::DECIMAL(9, 4)
           AS avg_return_rate,
       (sign(waited) * ((20 * abs(waited) + shipped) // (2 * shipped)) * 0.1)::DECIMAL(9, 1)
           AS avg_days_to_shipment
FROM customer_totals
JOIN habits USING (customer_id)
LEFT JOIN accounts USING (customer_id)
