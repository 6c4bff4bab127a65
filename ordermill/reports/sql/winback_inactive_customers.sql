-- uses: rfm_scorings
SELECT customer_id, last_order_date, min(o_orderdate) AS response_date,
       if(count(o_orderdate) > 0, 'won_back', 'inactive') AS outcome
FROM rfm_scorings
LEFT JOIN raw_orders
       ON o_custkey = customer_id AND o_orderdate BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'
WHERE before_day = DATE '2025-06-01' AND rfm_segment = 'Lost'
GROUP BY customer_id, last_order_date
