-- uses: mart_revenue_by_month
SELECT order_month, market_segment, region_name, nation_name, 'return_rate' AS alert,
       overall_return_rate AS rate, total_line_items
FROM mart_revenue_by_month WHERE overall_return_rate > 0.05
UNION ALL
SELECT order_month, market_segment, region_name, nation_name, 'late_delivery_rate',
       late_delivery_rate, total_line_items
FROM mart_revenue_by_month WHERE late_delivery_rate > 0.10
