-- The rows that landed in a source on each day from its first to its last.
WITH landed (source, load_date) AS (
    SELECT 'raw_orders', loaded_at::DATE FROM raw_orders
    UNION ALL SELECT 'raw_lineitems', loaded_at::DATE FROM raw_lineitems
    UNION ALL SELECT 'order_extracts', extracted_at::DATE FROM order_extracts
), calendar AS (
    SELECT source,
           unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE
               AS load_date
    FROM landed
    GROUP BY source
)
SELECT calendar.*, count(landed.source) AS row_count
FROM calendar LEFT JOIN landed USING (source, load_date)
GROUP BY ALL
