-- What a customer's order rows alone tell.
WITH tiers (customer_tier, starts_at) AS (
    VALUES ('Platinum', 1000000), ('Gold', 500000), ('Silver', 100000)
), totals AS (
    SELECT o_custkey AS customer_id, max(o_orderdate) AS last_order_date, count(*) AS total_orders,
           sum(o_totalprice)::DECIMAL(18, 2) AS lifetime_revenue
    FROM raw_orders
    WHERE o_custkey IS NOT NULL
    GROUP BY o_custkey
)
SELECT totals.*, coalesce(arg_max(customer_tier, starts_at), 'Bronze') AS customer_tier
FROM totals LEFT JOIN tiers ON lifetime_revenue >= starts_at
GROUP BY ALL
