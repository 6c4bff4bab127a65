-- uses: accounts
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOURS, event_ts) - to_hours(unnest([0, 6, 12, 18]))
                  AS window_start
    FROM (SELECT DISTINCT * FROM order_events)
    WHERE event_type = 'order_placed' AND event_ts IS NOT NULL
)
SELECT window_start, market_segment, region_name, count(*) AS orders_placed,
       sum(amount)::DECIMAL(18, 2) AS revenue
FROM windowed LEFT JOIN accounts USING (customer_id)
GROUP BY ALL
