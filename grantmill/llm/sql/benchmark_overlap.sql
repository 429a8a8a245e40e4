WITH texts AS (
    SELECT is_item, id, row_number() OVER () AS text_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, text_no, width, unnest(range(1, len(words) - width + 2)) AS item_word,
           unnest([array_to_string(words[first:first + width - 1], ' ') FOR first IN range(1, len(words) - width + 2)]) AS run
    FROM (SELECT *, least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0)
), runs AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[first:first + width - 1], ' ') FOR first IN range(1, len(words) - width + 2)]) AS run
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON NOT is_item AND width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word FROM runs JOIN windows USING (run))
    GROUP BY doc_id
), matches AS (
    -- Windows that follow each other in both the document and the item are one match.
    SELECT doc_id, count(*) + width - 1 AS longest_match, min(first_word) - 1 AS match_word, item_id::VARCHAR AS match_item
    FROM (SELECT *, first_word - item_word AS shift,
                 first_word - row_number() OVER (PARTITION BY doc_id, text_no, shift ORDER BY first_word) AS stretch
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id, item_id, text_no, width, shift, stretch
), longest AS (
    SELECT DISTINCT ON (doc_id) * FROM matches ORDER BY doc_id, longest_match DESC, match_word, match_item
)
SELECT id AS doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated,
       coalesce(longest_match, 0) AS longest_match, match_word, match_item
FROM texts LEFT JOIN hits ON id = hits.doc_id LEFT JOIN longest ON id = longest.doc_id
WHERE NOT is_item
