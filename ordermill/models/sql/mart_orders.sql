-- uses: int_orders_enriched
SELECT *,
       date_trunc('month', order_date)::DATE AS order_month,
       date_trunc('quarter', order_date)::DATE AS order_quarter,
       year(order_date)::INT AS order_year
FROM int_orders_enriched
