-- uses: usable_changes
SELECT DISTINCT ON (o_orderkey)
       o_orderkey AS order_id, extracted_at AS compared_at, o_orderstatus AS extract_status,
       o_totalprice::DECIMAL(18, 2) AS extract_price,
       order_status AS log_status, order_total_price AS log_price,
       CASE WHEN op IS NULL THEN 'not_in_log'
            WHEN op = 'd' THEN 'deleted_in_log'
            WHEN o_orderstatus IS NOT DISTINCT FROM order_status
             AND o_totalprice IS NOT DISTINCT FROM order_total_price THEN 'match'
            ELSE 'differs' END AS verdict
FROM order_extracts
LEFT JOIN usable_changes ON usable_changes.order_id = o_orderkey AND changed_at <= extracted_at
WHERE extracted_at = (SELECT max(extracted_at) FROM order_extracts)
ORDER BY o_orderkey, changed_at DESC, change_id DESC
