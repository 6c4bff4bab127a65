-- uses: mart_customers
SELECT customer_id, customer_name, total_line_items, avg_return_rate,
       ((20000 * total_late_deliveries + total_line_items) // (2 * total_line_items)
        * 0.0001)::DECIMAL(9, 4) AS late_delivery_rate,
       avg_return_rate > 0.3 AS high_returns, late_delivery_rate > 0.10 AS high_lateness
FROM mart_customers
WHERE high_returns OR high_lateness
