-- uses: customer_totals
SELECT * EXCLUDE (customer_tier),
       percent_rank() OVER (ORDER BY last_order_date NULLS FIRST) AS recency_rank,
       percent_rank() OVER (ORDER BY total_orders) AS frequency_rank,
       percent_rank() OVER (ORDER BY lifetime_revenue NULLS LAST) AS monetary_rank
FROM customer_totals
