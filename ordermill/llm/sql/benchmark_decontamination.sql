WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
), windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, len(run) AS width, array_to_string(run, ' ') AS wording
    FROM runs WHERE is_item AND len(run) = least(n_words, 13)
), passages AS (
    SELECT id, place, width, array_to_string(run[:width], ' ') AS wording
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(run) WHERE NOT is_item
), hits AS (
    SELECT id, count(DISTINCT covered) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS covered
        FROM passages JOIN windows USING (width, wording))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
