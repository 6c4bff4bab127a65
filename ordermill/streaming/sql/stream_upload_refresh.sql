-- uses: stream_order_uploads, stg_orders
WITH tiers (customer_tier, starts_at) AS (
    VALUES ('Platinum', 1000000), ('Gold', 500000), ('Silver', 100000)
), totals AS (
    SELECT customer_id, count(*) AS total_orders, count(upload_id) AS uploaded_orders,
           sum(order_total_price)::DECIMAL(18, 2) AS lifetime_revenue,
           max(order_date) AS last_order_date
    FROM (
        SELECT * FROM stream_order_uploads
        UNION ALL BY NAME
        SELECT * FROM stg_orders ANTI JOIN stream_order_uploads USING (order_id)
    )
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT totals.*, coalesce(arg_max(customer_tier, starts_at), 'Bronze') AS customer_tier
FROM totals LEFT JOIN tiers ON lifetime_revenue >= starts_at
GROUP BY ALL
