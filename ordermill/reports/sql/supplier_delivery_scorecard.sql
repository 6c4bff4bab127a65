-- uses: int_lineitems_enriched
WITH totals AS (
    SELECT supplier_id, supplier_name, supplier_region, count(*) AS line_items,
           ((20000 * count(*) FILTER (days_late > 0) + count(*)) // (2 * count(*))
            * 0.0001)::DECIMAL(9, 4) AS late_delivery_rate,
           ((20000 * count(*) FILTER (return_flag = 'R') + count(*)) // (2 * count(*))
            * 0.0001)::DECIMAL(9, 4) AS return_rate,
           avg(days_to_receive) AS avg_days_to_receive
    FROM int_lineitems_enriched
    GROUP BY supplier_id, supplier_name, supplier_region
)
SELECT *,
       rank() OVER (PARTITION BY supplier_region ORDER BY late_delivery_rate DESC) AS lateness_rank
FROM totals
