WITH judged AS (
    SELECT *, count(*) OVER (PARTITION BY extracted_at, o_orderkey) AS copies
    FROM order_extracts LEFT JOIN raw_customers ON o_custkey = c_custkey
), results AS (
    UNPIVOT (
        SELECT extracted_at AS run_at,
               count(*) - count(o_orderkey) AS "not_null o_orderkey",
               count(*) - count(o_custkey) AS "not_null o_custkey",
               count(*) - count(o_orderstatus) AS "not_null o_orderstatus",
               count(*) - count(o_totalprice) AS "not_null o_totalprice",
               count(*) - count(o_orderdate) AS "not_null o_orderdate",
               count(DISTINCT o_orderkey) FILTER (copies > 1) AS "unique o_orderkey",
               count(DISTINCT o_orderstatus) FILTER (o_orderstatus NOT IN ('O', 'F', 'P'))
                   AS "accepted_values o_orderstatus",
               count(o_custkey) - count(c_custkey) AS "relationships o_custkey"
        FROM judged
        GROUP BY extracted_at
    ) ON COLUMNS(* EXCLUDE (run_at)) INTO NAME check_name VALUE failures
), series AS (
    SELECT *, lag(failures) OVER runs AS previous_failures,
           count(*) FILTER (failures = 0) OVER runs AS passes_so_far
    FROM results
    WINDOW runs AS (PARTITION BY check_name ORDER BY run_at)
)
SELECT run_at, split_part(check_name, ' ', 2) AS column_name,
       split_part(check_name, ' ', 1) AS check_type, failures, previous_failures,
       min(run_at) FILTER (failures > 0)
           OVER (PARTITION BY check_name, passes_so_far ORDER BY run_at) AS failing_since
FROM series
