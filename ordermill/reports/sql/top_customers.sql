-- uses: customer_totals, accounts
SELECT (row_number() OVER (ORDER BY lifetime_revenue DESC, customer_id))::INT AS revenue_rank,
       customer_id, customer_name, total_orders, lifetime_revenue, customer_tier,
       coalesce(lifetime_revenue::DOUBLE / nullif(sum(lifetime_revenue) OVER (), 0)::DOUBLE, 0)
           AS revenue_share
FROM customer_totals LEFT JOIN accounts USING (customer_id)
WHERE lifetime_revenue IS NOT NULL
QUALIFY revenue_rank <= 100
