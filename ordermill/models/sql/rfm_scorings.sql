-- RFM scores from all orders, where before_day is null, and from those before a few days.
WITH days (before_day) AS (
    VALUES (NULL), (DATE '2025-01-01'), (DATE '2025-06-01'), (DATE '2025-07-01')
), segments (rfm_segment, low, high) AS (
    VALUES ('Champions', 13, 15), ('Loyal Customers', 10, 12), ('Potential Loyalists', 7, 9),
           ('At Risk', 5, 6), ('Lost', 3, 4)
), totals AS (
    SELECT before_day, o_custkey AS customer_id, max(o_orderdate) AS last_order_date,
           count(*) AS total_orders, sum(o_totalprice)::DECIMAL(18, 2) AS lifetime_revenue
    FROM raw_orders JOIN days ON before_day IS NULL OR o_orderdate < before_day
    WHERE o_custkey IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, greatest(count(*) OVER peers - 1, 1) AS others,
           rank() OVER (peers ORDER BY last_order_date NULLS FIRST) - 1 AS less_recent,
           rank() OVER (peers ORDER BY total_orders) - 1 AS less_frequent,
           rank() OVER (peers ORDER BY lifetime_revenue NULLS LAST) - 1 AS less_valuable
    FROM totals
    WINDOW peers AS (PARTITION BY before_day)
), scored AS (
    SELECT * EXCLUDE (others, less_recent, less_frequent, less_valuable),
           greatest(ceil(5 * less_recent / others), 1)::INT AS recency_score,
           greatest(ceil(5 * less_frequent / others), 1)::INT AS frequency_score,
           greatest(ceil(5 * less_valuable / others), 1)::INT AS monetary_score,
           recency_score + frequency_score + monetary_score AS rfm_score
    FROM ranked
)
SELECT scored.*, rfm_segment FROM scored JOIN segments ON rfm_score BETWEEN low AND high
