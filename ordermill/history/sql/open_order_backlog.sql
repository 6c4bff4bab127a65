-- uses: orders_snapshot
SELECT run_at, order_status, count(*) AS orders,
       sum(order_total_price)::DECIMAL(18, 2) AS backlog_value, min(order_date) AS oldest_order_date
FROM (SELECT DISTINCT extracted_at AS run_at FROM order_extracts)
JOIN orders_snapshot ON valid_from <= run_at AND (valid_to IS NULL OR run_at < valid_to)
WHERE order_status IN ('O', 'P')
GROUP BY ALL
