WITH uploads AS (
    SELECT customer_id, event_ts,
           event_ts > lag(event_ts) OVER (PARTITION BY customer_id ORDER BY event_ts)
                      + INTERVAL 30 MINUTES AS after_gap
    FROM (SELECT DISTINCT * FROM order_events)
    WHERE event_type = 'photo_uploaded' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY event_ts) AS gaps
    FROM uploads
)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) AS uploads
FROM numbered
GROUP BY customer_id, gaps
