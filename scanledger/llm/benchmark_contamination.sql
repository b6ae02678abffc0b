WITH split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, row_number() OVER () AS text_number
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM split, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE kind = 'item' AND len(words) > 0
), runs AS (
    SELECT text_number, size, unnest(list_transform(generate_series(1, len(words) - size + 1),
        lambda start: {'start': start, 'phrase': array_to_string(words[start:start + size - 1], ' ')}), recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE kind = 'document'
), hits AS (
    SELECT text_number, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (SELECT text_number, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (size, phrase))
    GROUP BY text_number
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (text_number)
WHERE kind = 'document'
