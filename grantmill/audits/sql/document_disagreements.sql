-- Projects whose three review extracts differ in their current document.
WITH documents AS (
    SELECT *, split_part(n_doc, '_', 1) AS x, coalesce(nullif(split_part(n_doc, '_', 2), ''), '0') AS y
    FROM (
        SELECT agency, n_proj, familia, n_doc, 'header' AS part FROM expense_reviews
        UNION SELECT agency, n_proj, familia, n_doc, 'items' FROM investment_lines
        UNION SELECT agency, n_proj, familia, n_doc, 'lines' FROM invoice_lines
    )
    WHERE regexp_full_match(n_doc, '\d{1,9}(_\d{1,9})?') AND (familia = 'appi' OR (agency = 'a' AND familia = 'facie'))
    QUALIFY if(agency = 'a',
               rank() OVER (PARTITION BY agency, n_proj, part ORDER BY familia = 'facie' DESC, x::BIGINT DESC),
               rank() OVER (PARTITION BY agency, n_proj, part ORDER BY x DESC, y DESC)) = 1
)
SELECT agency, n_proj,
       max(document) FILTER (part = 'header') AS header_doc,
       max(document) FILTER (part = 'items') AS items_doc,
       max(document) FILTER (part = 'lines') AS lines_doc
FROM (SELECT *, familia || '/' || if(agency = 'a', x::BIGINT::TEXT, x || '_' || y) AS document FROM documents)
GROUP BY agency, n_proj
HAVING header_doc IS DISTINCT FROM items_doc OR items_doc IS DISTINCT FROM lines_doc
