-- uses: upload_lines, upload_headers
WITH texts AS (
    SELECT upload_id, uploaded_at, line_no,
           fields[list_position(header, 'o_orderkey')] AS order_key,
           fields[list_position(header, 'o_custkey')] AS customer_key,
           fields[list_position(header, 'o_orderstatus')] AS order_status,
           fields[list_position(header, 'o_totalprice')] AS price,
           fields[list_position(header, 'o_orderdate')] AS placed
    FROM upload_lines JOIN upload_headers USING (upload_id)
    WHERE status = 'loaded' AND line_no > 1 AND len(fields) = len(header)
)
SELECT upload_id, uploaded_at, line_no, TRY_CAST(order_key AS BIGINT) AS order_id,
       TRY_CAST(customer_key AS BIGINT) AS customer_id, order_status,
       TRY_CAST(price AS DECIMAL(18, 2)) AS order_total_price,
       TRY_CAST(placed AS DATE) AS order_date
FROM texts
WHERE regexp_full_match(order_key, '[0-9]{1,18}')
  AND regexp_full_match(customer_key, '[0-9]{1,18}')
  AND order_status IN ('O', 'F', 'P')
  AND regexp_full_match(price, '-?[0-9]{1,10}\.[0-9]{2}')
  AND regexp_full_match(placed, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND TRY_CAST(placed AS DATE) >= DATE '0001-01-01'
