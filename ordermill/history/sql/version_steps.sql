-- Each version beside the one that it replaced.
-- uses: orders_snapshot
SELECT later.*, earlier.order_id IS NULL AS is_first, earlier.order_status AS earlier_status,
       earlier.order_total_price AS earlier_price
FROM orders_snapshot AS later
LEFT JOIN orders_snapshot AS earlier
       ON earlier.order_id = later.order_id AND earlier.valid_to = later.valid_from
