-- uses: mart_customers, rfm_scores
WITH judged AS (
    SELECT customer_id, rfm_segment, customer_tier,
           unnest([CASE rfm_segment WHEN 'At Risk' THEN 're_engage' WHEN 'Lost' THEN 'win_back'
                                    WHEN 'Champions' THEN 'reward' END,
                   if(customer_tier = 'Platinum', 'account_manager', NULL),
                   if(avg_days_to_shipment > 10, 'operations_review', NULL),
                   if(avg_return_rate > 0.3, 'crm_follow_up', NULL)]) AS action
    FROM mart_customers JOIN rfm_scores USING (customer_id)
)
SELECT * FROM judged WHERE action IS NOT NULL
