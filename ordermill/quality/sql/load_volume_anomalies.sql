-- uses: rows_per_day
WITH baselines AS (
    SELECT *,
           if(count(*) OVER weeks = 28, avg(row_count) OVER weeks, NULL) AS baseline_mean,
           if(count(*) OVER weeks = 28, stddev_samp(row_count) OVER weeks, NULL) AS baseline_stddev
    FROM rows_per_day
    WHERE source IN ('raw_orders', 'raw_lineitems')
    WINDOW weeks AS (
        PARTITION BY source ORDER BY load_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, coalesce(abs(row_count - baseline_mean) > 3 * baseline_stddev + 1e-9, false) AS is_anomaly
FROM baselines
