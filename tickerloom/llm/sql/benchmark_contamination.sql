WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, size, array_to_string(words[first:first + size - 1], ' ') AS phrase
    FROM (
        SELECT *, least(len(words), 13) AS size, unnest(range(1, len(words) - size + 2)) AS first
        FROM split
        WHERE kind = 'item' AND len(words) > 0
    )
),
phrases AS (
    SELECT id AS doc_id, size, unnest([
        {'first': first, 'phrase': array_to_string(words[first:first + size - 1], ' ')}
        FOR first IN range(1, len(words) - size + 2)
    ], recursive := true)
    FROM split, (SELECT DISTINCT size FROM windows)
    WHERE kind = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list(DISTINCT item_id::VARCHAR) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS word_no
        FROM phrases JOIN windows USING (size, phrase)
    )
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(list_sort(item_ids), ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
