-- uses: rfm_scorings
WITH moves AS (
    SELECT coalesce(earlier.rfm_segment, 'New') AS from_segment, later.rfm_segment AS to_segment,
           count(*) AS customers
    FROM rfm_scorings AS later
    LEFT JOIN rfm_scorings AS earlier
           ON earlier.customer_id = later.customer_id AND earlier.before_day = DATE '2025-01-01'
    WHERE later.before_day = DATE '2025-07-01'
    GROUP BY ALL
)
SELECT *, customers / sum(customers) OVER (PARTITION BY from_segment) AS share FROM moves
