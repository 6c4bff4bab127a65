-- uses: mart_customers_rfm
SELECT row_number() OVER (ORDER BY rfm_score DESC, lifetime_revenue DESC NULLS LAST, customer_id)
           AS priority,
       customer_id, customer_name, lifetime_revenue, rfm_score, rfm_segment
FROM mart_customers_rfm
WHERE rfm_segment IN ('Champions', 'Loyal Customers')
