-- uses: orders_snapshot
SELECT DISTINCT ON (order_id) *
FROM orders_snapshot
WHERE valid_from <= TIMESTAMP '2025-06-15 06:00:00'
ORDER BY order_id, valid_from DESC
