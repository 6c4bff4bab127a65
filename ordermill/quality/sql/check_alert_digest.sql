-- uses: extract_check_results
SELECT *
FROM extract_check_results
WHERE failures > 0 AND run_at > (SELECT max(extracted_at) FROM order_extracts) - INTERVAL 24 HOURS
