-- uses: rfm_scorings
SELECT * EXCLUDE (before_day), (DATE '2025-07-01' - last_order_date)::INT AS days_since_last_order
FROM rfm_scorings
WHERE before_day IS NULL
