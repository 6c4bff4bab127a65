-- uses: usable_changes
SELECT * EXCLUDE (op)
FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND op <> 'd'
