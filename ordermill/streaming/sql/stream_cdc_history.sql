-- uses: usable_changes
WITH opening AS (
    SELECT *
    FROM usable_changes
    WHERE op <> 'd'
    WINDOW logged AS (PARTITION BY order_id ORDER BY changed_at, change_id)
    QUALIFY row_number() OVER logged = 1
         OR order_status IS DISTINCT FROM lag(order_status) OVER logged
         OR order_total_price IS DISTINCT FROM lag(order_total_price) OVER logged
)
SELECT * EXCLUDE (op, changed_at), changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS valid_to,
       valid_to IS NULL AS is_current
FROM opening
