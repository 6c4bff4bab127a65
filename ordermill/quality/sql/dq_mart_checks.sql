-- uses: mart_orders, mart_customers, mart_customers_rfm, mart_revenue_by_month
WITH results (model, column_name, failures, check_type) AS (
    SELECT 'mart_orders', 'order_id', count(order_id), 'unique'
    FROM (SELECT order_id FROM mart_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_customers', 'customer_id', count(customer_id), 'unique'
    FROM (SELECT customer_id FROM mart_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_customers_rfm', 'customer_id', count(customer_id), 'unique'
    FROM (SELECT customer_id FROM mart_customers_rfm GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'mart_orders', *, 'not_null' FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(customer_id|order_(id|status|total_price|date))$'))
        FROM mart_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'mart_customers', *, 'not_null' FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(customer_(id|tier)|lifetime_revenue|total_orders)$'))
        FROM mart_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'mart_customers_rfm', *, 'not_null' FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(* EXCLUDE (nation_name, region_name)))
        FROM mart_customers_rfm) ON COLUMNS(*))
    UNION ALL
    SELECT 'mart_revenue_by_month', *, 'not_null' FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS('^(order_month|gross_revenue|net_revenue|order_count)$'))
        FROM mart_revenue_by_month) ON COLUMNS(*))
    UNION ALL
    SELECT 'mart_orders', 'order_status', count(DISTINCT order_status), 'accepted_values'
    FROM mart_orders WHERE order_status NOT IN ('O', 'F', 'P')
    UNION ALL
    SELECT 'mart_customers', 'customer_tier', count(DISTINCT customer_tier), 'accepted_values'
    FROM mart_customers WHERE customer_tier NOT IN ('Platinum', 'Gold', 'Silver', 'Bronze')
    UNION ALL
    SELECT 'mart_customers_rfm', 'customer_tier', count(DISTINCT customer_tier), 'accepted_values'
    FROM mart_customers_rfm WHERE customer_tier NOT IN ('Platinum', 'Gold', 'Silver', 'Bronze')
    UNION ALL
    SELECT 'mart_customers_rfm', 'rfm_segment', count(DISTINCT rfm_segment), 'accepted_values'
    FROM mart_customers_rfm
    WHERE rfm_segment
          NOT IN ('Champions', 'Loyal Customers', 'Potential Loyalists', 'At Risk', 'Lost')
    UNION ALL
    SELECT 'mart_customers_rfm', 'market_segment', count(DISTINCT market_segment), 'accepted_values'
    FROM mart_customers_rfm
    WHERE market_segment NOT IN ('AUTOMOBILE', 'BUILDING', 'FURNITURE', 'MACHINERY', 'HOUSEHOLD')
    UNION ALL
    SELECT 'mart_customers_rfm', *, 'accepted_range' FROM (UNPIVOT (
        SELECT count(*) FILTER (recency_score NOT BETWEEN 1 AND 5) AS recency_score,
               count(*) FILTER (frequency_score NOT BETWEEN 1 AND 5) AS frequency_score,
               count(*) FILTER (monetary_score NOT BETWEEN 1 AND 5) AS monetary_score,
               count(*) FILTER (rfm_score NOT BETWEEN 3 AND 15) AS rfm_score
        FROM mart_customers_rfm) ON COLUMNS(*))
    UNION ALL
    SELECT 'mart_orders', 'customer_id', count(customer_id), 'relationships'
    FROM mart_orders ANTI JOIN mart_customers USING (customer_id)
    UNION ALL
    SELECT 'mart_customers_rfm', 'customer_id', count(customer_id), 'relationships'
    FROM mart_customers_rfm ANTI JOIN mart_customers USING (customer_id)
)
SELECT *, if(failures > 0, 'fail', 'pass') AS status FROM results
