-- uses: accounts
WITH monthly AS (
    SELECT date_trunc('month', o_orderdate)::DATE AS order_month, region_name, market_segment,
           sum(o_totalprice)::DECIMAL(18, 2) AS gross_revenue
    FROM raw_orders LEFT JOIN accounts ON o_custkey = customer_id
    WHERE o_orderdate IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT later.*,
           max(earlier.gross_revenue) FILTER (
               earlier.order_month = later.order_month - INTERVAL 1 MONTH
           ) AS previous_month_revenue,
           max(earlier.gross_revenue) FILTER (
               earlier.order_month = later.order_month - INTERVAL 12 MONTHS
           ) AS previous_year_revenue
    FROM monthly AS later
    JOIN monthly AS earlier
      ON earlier.region_name IS NOT DISTINCT FROM later.region_name
     AND earlier.market_segment IS NOT DISTINCT FROM later.market_segment
    GROUP BY ALL
)
SELECT *,
       if(previous_month_revenue <> 0,
          (gross_revenue - previous_month_revenue)::DOUBLE / previous_month_revenue::DOUBLE,
          0) AS month_growth,
       if(previous_year_revenue <> 0,
          (gross_revenue - previous_year_revenue)::DOUBLE / previous_year_revenue::DOUBLE,
          0) AS year_growth
FROM compared
