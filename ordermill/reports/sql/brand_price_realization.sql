-- uses: int_lineitems_enriched
WITH totals AS (
    SELECT brand, part_type, count(*) AS line_items,
           sum(gross_amount)::DECIMAL(18, 2) AS gross_amount,
           count(*) FILTER (discount_vs_retail > 0) AS below_retail_lines,
           (sum(discount_vs_retail) * 100)::BIGINT AS cents, count(discount_vs_retail) AS gaps
    FROM int_lineitems_enriched
    GROUP BY ALL
)
SELECT * EXCLUDE (cents, gaps),
       (sign(cents) * ((2 * abs(cents) + gaps) // (2 * gaps)) * 0.01)::DECIMAL(18, 2)
           AS avg_discount_vs_retail
FROM totals
