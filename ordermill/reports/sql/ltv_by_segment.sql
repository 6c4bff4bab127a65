-- uses: customer_totals, accounts
SELECT market_segment, region_name, count(*) AS customers,
       sum(lifetime_revenue)::DECIMAL(18, 2) AS total_ltv,
       avg(lifetime_revenue)::DOUBLE AS avg_ltv, median(lifetime_revenue::DOUBLE) AS median_ltv
FROM customer_totals LEFT JOIN accounts USING (customer_id)
GROUP BY ALL
