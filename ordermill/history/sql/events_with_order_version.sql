-- uses: orders_snapshot
SELECT DISTINCT ON (event_id)
       event_id, sent.order_id, event_type, event_ts, valid_from, order_status, order_total_price
FROM order_events AS sent
LEFT JOIN orders_snapshot AS held ON held.order_id = sent.order_id AND valid_from <= event_ts
WHERE sent.order_id IS NOT NULL
ORDER BY event_id, valid_from DESC
