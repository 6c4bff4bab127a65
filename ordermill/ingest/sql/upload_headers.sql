-- uses: upload_lines
WITH headed AS (
    SELECT order_uploads.upload_id, uploaded_at, line_no, coalesce(fields, []) AS header,
           ['o_orderkey', 'o_custkey', 'o_orderstatus', 'o_totalprice', 'o_orderdate'] AS needed
    FROM order_uploads
    LEFT JOIN upload_lines ON upload_lines.upload_id = order_uploads.upload_id AND line_no = 1
), compared AS (
    SELECT *, list_filter(needed, lambda name: NOT list_contains(header, name)) AS missing,
           list_filter(header, lambda name: list_contains(needed, name)) AS found
    FROM headed
)
SELECT upload_id, uploaded_at, header,
       CASE WHEN line_no IS NULL THEN 'empty'
            WHEN len(missing) = 0 AND len(found) = 5 THEN 'loaded'
            ELSE 'rejected' END AS status,
       if(line_no = 1 AND len(missing) > 0, array_to_string(missing, ','), NULL) AS missing_columns
FROM compared
