WITH stretches AS (
    SELECT *
    FROM (SELECT DISTINCT o_orderkey, o_orderstatus, extracted_at FROM order_extracts)
    WINDOW sightings AS (PARTITION BY o_orderkey ORDER BY extracted_at)
    QUALIFY row_number() OVER sightings = 1
         OR o_orderstatus IS DISTINCT FROM lag(o_orderstatus) OVER sightings
), moves AS (
    SELECT o_orderkey, lag(o_orderstatus) OVER in_time AS from_status, o_orderstatus AS to_status,
           (epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER in_time)) / 3.6e9 AS waited
    FROM stretches
    WINDOW in_time AS (PARTITION BY o_orderkey ORDER BY extracted_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT o_orderkey) AS orders,
       avg(waited) AS avg_wait_hours, max(waited) AS max_wait_hours
FROM moves
WHERE waited IS NOT NULL
GROUP BY ALL
