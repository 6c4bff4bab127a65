-- uses: mart_orders, mart_customers, mart_revenue_by_month
WITH totals (model, row_count, amount, items) AS (
    SELECT 'mart_orders', count(*), sum(order_total_price), sum(line_item_count) FROM mart_orders
    UNION ALL
    SELECT 'mart_customers', count(*), sum(lifetime_revenue), sum(total_line_items)
    FROM mart_customers
    UNION ALL
    SELECT 'mart_revenue_by_month', count(*), sum(gross_revenue), sum(total_line_items)
    FROM mart_revenue_by_month
)
SELECT model, row_count, coalesce(amount, 0)::DECIMAL(18, 2) AS revenue,
       coalesce(items, 0)::BIGINT AS line_items,
       ((SELECT coalesce(sum(o_totalprice), 0) FROM raw_orders) - revenue)::DECIMAL(18, 2)
           AS revenue_gap,
       (SELECT count(*) FROM raw_lineitems) - line_items AS line_gap
FROM totals
