-- The fields of each non-empty line of each upload; null if a quote is left open.
WITH split AS (
    SELECT upload_id, list_filter(regexp_split_to_array(content, '\r?\n'), lambda line: line <> '')
                          AS lines
    FROM order_uploads
), numbered AS (
    SELECT upload_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) || ',' AS line
    FROM split
)
SELECT upload_id, line_no,
       if(regexp_full_match(line, '(("([^"]|"")*"|[^",][^,]*|),)*'),
          list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
                         lambda field: if(field[1] = '"', replace(field[2:-2], '""', '"'), field)),
          NULL) AS fields
FROM numbered
