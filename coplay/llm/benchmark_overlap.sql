-- standalone
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT *, unnest(range(1, len(words) + 1)) AS place FROM worded
), item_windows AS (
    SELECT DISTINCT item, least(len(words), 10) AS size,
        array_to_string(words[place:place + 9], ' ') AS passage
    FROM placed WHERE item IS NOT NULL AND (place = 1 OR place + 9 <= len(words))
), document_windows AS (
    SELECT doc_id, place, size, array_to_string(words[place:place + size - 1], ' ') AS passage
    FROM placed, (SELECT DISTINCT size FROM item_windows) WHERE item IS NULL
), hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (size, passage)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) WHERE item IS NULL
