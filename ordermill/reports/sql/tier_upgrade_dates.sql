WITH tiers (customer_tier, starts_at) AS (
    VALUES ('Platinum', 1000000), ('Gold', 500000), ('Silver', 100000)
), running AS (
    SELECT o_custkey AS customer_id, o_orderdate AS reached_on,
           (sum(o_totalprice) OVER to_day_end)::DECIMAL(18, 2) AS revenue_then,
           (o_orderdate - min(o_orderdate) OVER to_day_end)::INT AS days_to_reach
    FROM raw_orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
    WINDOW to_day_end AS (PARTITION BY o_custkey ORDER BY o_orderdate)
)
SELECT DISTINCT ON (customer_id, customer_tier) running.*, customer_tier
FROM running JOIN tiers ON revenue_then >= starts_at
ORDER BY customer_id, customer_tier, reached_on
