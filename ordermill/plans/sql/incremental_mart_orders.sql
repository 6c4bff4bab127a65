-- uses: mart_orders
WITH touches (order_id, loaded_at) AS (
    SELECT o_orderkey, loaded_at FROM raw_orders
    UNION ALL SELECT l_orderkey, loaded_at FROM raw_lineitems
), loads AS (
    SELECT order_id,
           CASE WHEN max(loaded_at) < DATE '2025-06-01' THEN 1
                WHEN max(loaded_at) < DATE '2025-06-16' THEN 2
                ELSE 3 END AS last_load
    FROM touches
    GROUP BY order_id
)
SELECT * FROM mart_orders JOIN loads USING (order_id)
