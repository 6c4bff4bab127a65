-- uses: landed_rows
WITH seen AS (
    SELECT run_at, source, loaded_at, unlisted, epoch_us(run_at) - epoch_us(loaded_at) AS age
    FROM unnest([TIMESTAMP '2025-04-15 06:00:00', TIMESTAMP '2025-07-01 06:00:00']) AS runs (run_at)
    CROSS JOIN unnest(['raw_orders', 'raw_lineitems', 'raw_customers', 'raw_products',
                       'raw_suppliers', 'raw_nations', 'raw_regions']) AS sources (source)
    LEFT JOIN (
        FROM landed_rows
        UNION ALL SELECT 'raw_nations', TIMESTAMP '2000-01-01', NULL FROM raw_nations
        UNION ALL SELECT 'raw_regions', TIMESTAMP '2000-01-01', NULL FROM raw_regions
    ) AS landed (name, loaded_at, unlisted) ON name = source AND loaded_at <= run_at
), measured AS (
    SELECT run_at, source, min(age) AS age, count(loaded_at) AS total,
           count(DISTINCT unlisted) AS codes, histogram(seen.age // 86400000000) AS days
    FROM seen GROUP BY ALL
), results (run_at, source, check_type, observed, status) AS (
    SELECT run_at, source, 'freshness', age // 3600000000,
           CASE WHEN age <= 7 * 86400000000 THEN 'pass'
                WHEN age <= 30 * 86400000000 THEN 'warn' ELSE 'error' END
    FROM measured WHERE source NOT IN ('raw_nations', 'raw_regions')
    UNION ALL
    SELECT run_at, source, 'min_rows', total, if(total < 1, 'error', 'pass') FROM measured
    UNION ALL
    SELECT run_at, source, 'volume', coalesce(days[0], 0)::BIGINT,
           if(days[0] IS NULL OR 2 * days[0] < list_max([days[back] FOR back IN range(1, 8)]),
              'error', 'pass')
    FROM measured WHERE source IN ('raw_orders', 'raw_lineitems')
    UNION ALL
    SELECT run_at, source, 'accepted_values', codes, if(codes > 0, 'error', 'pass')
    FROM measured WHERE source IN ('raw_orders', 'raw_lineitems', 'raw_customers')
)
SELECT *, bool_and(status <> 'error') OVER (PARTITION BY run_at) AS may_build FROM results
