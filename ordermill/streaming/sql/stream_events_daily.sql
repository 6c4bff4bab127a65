SELECT event_ts::DATE AS event_date, event_type, count(*) AS events,
       sum(amount)::DECIMAL(18, 2) AS total_amount
FROM (SELECT DISTINCT * FROM order_events)
WHERE received_at <= event_ts + INTERVAL 24 HOURS
GROUP BY ALL
