-- uses: orders_snapshot
SELECT *, valid_to IS NULL AS is_current FROM orders_snapshot
