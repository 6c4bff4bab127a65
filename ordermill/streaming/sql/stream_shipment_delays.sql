WITH placed AS (
    SELECT order_id, min(event_ts) FILTER (event_type = 'order_placed') AS placed_at,
           placed_at + INTERVAL 240 HOURS AS deadline,
           min(event_ts) FILTER (event_type = 'order_shipped') AS first_shipped_at
    FROM order_events
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT *
FROM placed
ANTI JOIN order_events AS settled
       ON settled.order_id = placed.order_id AND event_ts <= deadline
      AND event_type IN ('order_shipped', 'order_cancelled')
WHERE deadline < (SELECT max(received_at) FROM order_events)
