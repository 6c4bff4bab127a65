SELECT date_trunc('hour', received_at) AS hour_start, event_type, count(*) AS deliveries,
       count(*) FILTER (event_ts IS NULL) AS untimed,
       count(*) FILTER (received_at > event_ts + INTERVAL 24 HOURS) AS late,
       max((epoch_us(received_at) - epoch_us(event_ts)) / 3600e6) AS max_delay_hours
FROM order_events
GROUP BY ALL
