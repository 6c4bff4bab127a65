-- uses: customer_totals
WITH counted AS (
    SELECT customer_tier, count(*) AS customers, sum(lifetime_revenue)::DECIMAL(18, 2) AS revenue
    FROM customer_totals
    GROUP BY customer_tier
)
SELECT *, customers / sum(customers) OVER () AS customer_share,
       if(sum(revenue) OVER () <> 0, revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE, 0)
           AS revenue_share
FROM counted
