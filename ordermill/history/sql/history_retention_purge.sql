-- uses: orders_snapshot
SELECT * FROM orders_snapshot WHERE valid_to IS NULL OR valid_to > TIMESTAMP '2025-06-17 06:00:00'
