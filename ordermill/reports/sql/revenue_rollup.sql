-- uses: mart_orders
SELECT CASE grouping(order_year, region_name, nation_name)
            WHEN 0 THEN 'nation' WHEN 1 THEN 'region' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       order_year, region_name, nation_name, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS active_customers,
       sum(order_total_price)::DECIMAL(18, 2) AS gross_revenue
FROM mart_orders
GROUP BY ROLLUP (order_year, region_name, nation_name)
HAVING count(*) > 0
