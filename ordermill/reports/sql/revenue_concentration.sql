-- uses: customer_totals
WITH running AS (
    SELECT customer_id, row_number() OVER largest_first AS revenue_rank, lifetime_revenue,
           sum(lifetime_revenue) OVER largest_first AS so_far,
           sum(lifetime_revenue) OVER () AS total
    FROM customer_totals
    WHERE lifetime_revenue > 0
    WINDOW largest_first AS (ORDER BY lifetime_revenue DESC, customer_id)
)
SELECT * EXCLUDE (so_far, total), so_far::DECIMAL(18, 2) AS cumulative_revenue,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       5 * (so_far - lifetime_revenue) < 4 * total AS in_top_80
FROM running
