-- DuckDB divides in floating point, so here and elsewhere a rate is rounded in integers.
-- uses: stg_orders, order_line_summary, accounts
SELECT * EXCLUDE (clerk, ship_priority, order_comment, order_total_price),
       order_total_price::DECIMAL(18, 2) AS order_total_price,
       (first_ship_date - order_date)::INT AS days_to_first_shipment,
       coalesce((20000 * returned_line_count + line_item_count) // (2 * line_item_count) * 0.0001,
                0)::DECIMAL(9, 4) AS return_rate
FROM stg_orders
LEFT JOIN order_line_summary USING (order_id)
LEFT JOIN accounts USING (customer_id)
