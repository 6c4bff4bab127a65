-- uses: dq_staging_checks, dq_mart_checks
SELECT * FROM dq_staging_checks UNION ALL SELECT * FROM dq_mart_checks
