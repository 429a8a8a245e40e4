WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM (SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_shared
          FROM shingles one JOIN shingles other USING (shingle)
          GROUP BY ALL)
    JOIN sizes one ON one.doc_id = one_id
    JOIN sizes other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 75 * (one.n_shingles + other.n_shingles - n_shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON reached = one_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY ALL
