-- uses: extract_check_results
SELECT *, 'order_extracts' AS model,
       CASE WHEN coalesce(previous_failures, 0) = 0 THEN if(failures = 0, 'passing', 'new')
            WHEN failures = 0 THEN 'resolved'
            WHEN failures = previous_failures THEN 'unchanged'
            ELSE if(failures > previous_failures, 'worse', 'better') END AS trend
FROM extract_check_results
