-- uses: version_steps
SELECT order_id, count(*) AS versions,
       count(*) FILTER (NOT is_first AND order_status IS DISTINCT FROM earlier_status)
           AS status_changes,
       count(*) FILTER (NOT is_first AND order_total_price IS DISTINCT FROM earlier_price)
           AS price_changes,
       min(valid_from) AS first_seen_at, max(valid_from) AS last_changed_at,
       max(order_total_price) FILTER (is_first) AS first_price,
       max(order_total_price) FILTER (valid_to IS NULL) AS current_price,
       max(order_status) FILTER (valid_to IS NULL) AS current_status
FROM version_steps
GROUP BY order_id
