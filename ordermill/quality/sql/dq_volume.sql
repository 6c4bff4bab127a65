-- uses: rows_per_day
SELECT load_date, row_count,
       max(row_count) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
           AS baseline_rows,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN 2 * row_count < baseline_rows THEN 'truncated'
            ELSE 'ok' END AS status
FROM rows_per_day
WHERE source = 'order_extracts'
