-- uses: rfm_scores
SELECT rfm_segment, count(*) AS customers, sum(lifetime_revenue)::DECIMAL(18, 2) AS revenue,
       avg(total_orders) AS avg_orders, avg(days_since_last_order) AS avg_days_since_last_order
FROM rfm_scores
GROUP BY rfm_segment
