-- uses: mart_orders
WITH waits AS (
    SELECT region_name, order_priority, days_to_first_shipment AS waited,
           count(waited) OVER (peers ORDER BY waited NULLS FIRST) AS at_or_below,
           count(waited) OVER peers AS measured
    FROM mart_orders
    WINDOW peers AS (PARTITION BY region_name, order_priority)
)
SELECT region_name, order_priority, count(*) AS orders, count(waited) AS measured_orders,
       avg(waited) AS avg_days, min(waited) AS min_days, max(waited) AS max_days,
       min(waited) FILTER (100 * at_or_below >= 50 * measured) AS median_days,
       min(waited) FILTER (100 * at_or_below >= 90 * measured) AS p90_days
FROM waits
GROUP BY ALL
