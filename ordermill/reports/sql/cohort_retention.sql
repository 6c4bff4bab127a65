WITH placed AS (
    SELECT *, date_trunc('month', min(o_orderdate) OVER (PARTITION BY o_custkey))::DATE
                  AS cohort_month
    FROM raw_orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT o_custkey) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, o_orderdate)::INT AS months_since,
       cohort_size, count(DISTINCT o_custkey) AS active_customers,
       count(DISTINCT o_custkey) / cohort_size AS retention,
       sum(o_totalprice)::DECIMAL(18, 2) AS revenue
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
