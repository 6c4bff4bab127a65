-- uses: mart_customers_rfm
SELECT customer_id, customer_name, total_orders, lifetime_revenue, last_order_date,
       days_since_last_order, rfm_score, rfm_segment
FROM mart_customers_rfm
WHERE rfm_segment IN ('At Risk', 'Lost')
