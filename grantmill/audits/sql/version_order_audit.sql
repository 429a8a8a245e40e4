-- Projects whose latest document differs between text order and numeric order.
WITH numbered AS (
    SELECT agency, n_proj, n_linha,
           split_part(n_doc, '_', 1) AS x, coalesce(nullif(split_part(n_doc, '_', 2), ''), '0') AS y,
           x::BIGINT || '_' || y::BIGINT AS document,
           rank() OVER (PARTITION BY agency, n_proj ORDER BY x DESC, y DESC) = 1 AS by_text,
           rank() OVER (PARTITION BY agency, n_proj ORDER BY x::BIGINT DESC, y::BIGINT DESC) = 1 AS by_number
    FROM invoice_lines
    WHERE agency <> 'a' AND familia = 'appi' AND regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?')
)
SELECT agency, n_proj,
       max(document) FILTER (by_text) AS text_doc,
       max(document) FILTER (by_number) AS numeric_doc,
       count(DISTINCT n_linha) FILTER (by_text) AS text_lines,
       count(DISTINCT n_linha) FILTER (by_number) AS numeric_lines,
       count(DISTINCT n_linha) FILTER (by_text OR by_number) - text_lines AS lost_lines
FROM numbered
GROUP BY agency, n_proj
HAVING text_doc <> numeric_doc
