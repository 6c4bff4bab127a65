-- uses: good_upload_records
SELECT DISTINCT ON (order_id) * EXCLUDE (uploaded_at, line_no)
FROM good_upload_records
ORDER BY order_id, uploaded_at DESC, upload_id DESC, line_no DESC
