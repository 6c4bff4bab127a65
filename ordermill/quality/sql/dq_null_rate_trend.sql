WITH measured AS (
    UNPIVOT (
        SELECT extracted_at AS run_at, count(*) AS row_count,
               count(*) - count(COLUMNS(* EXCLUDE (o_orderkey, extracted_at)))
        FROM order_extracts
        GROUP BY extracted_at
    ) ON COLUMNS(* EXCLUDE (run_at, row_count)) INTO NAME column_name VALUE null_count
), compared AS (
    SELECT *, lag(null_count, 7) OVER runs AS nulls_then, lag(row_count, 7) OVER runs AS rows_then
    FROM measured
    WINDOW runs AS (PARTITION BY column_name ORDER BY run_at)
)
SELECT run_at, column_name, row_count, null_count, null_count / row_count AS null_rate,
       nulls_then / rows_then AS earlier_null_rate,
       coalesce(100 * (null_count * rows_then - nulls_then * row_count) > row_count * rows_then,
                false) AS rising
FROM compared
