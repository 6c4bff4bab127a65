-- uses: stg_lineitems
SELECT order_id, count(*) AS line_item_count,
       sum(gross_amount)::DECIMAL(18, 2) AS total_gross_amount,
       sum(net_amount)::DECIMAL(18, 2) AS total_net_amount,
       sum(net_amount_with_tax)::DECIMAL(18, 2) AS total_net_amount_with_tax,
       min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date,
       count(*) FILTER (return_flag = 'R') AS returned_line_count,
       count(*) FILTER (receipt_date > commit_date) AS late_delivery_count
FROM stg_lineitems
GROUP BY order_id
