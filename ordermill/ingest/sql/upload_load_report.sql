-- uses: upload_lines, upload_headers, good_upload_records
SELECT upload_id, status, missing_columns, count(*) FILTER (line_no > 1) AS records,
       count(order_id) AS good_records
FROM upload_headers
LEFT JOIN upload_lines USING (upload_id)
LEFT JOIN good_upload_records USING (upload_id, line_no)
GROUP BY ALL
