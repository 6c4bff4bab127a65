-- uses: rfm_scores, customer_totals, accounts
SELECT rfm_scores.*, customer_tier, customer_name, market_segment, nation_name, region_name
FROM rfm_scores
JOIN customer_totals USING (customer_id)
LEFT JOIN accounts USING (customer_id)
